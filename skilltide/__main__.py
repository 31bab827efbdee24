from skilltide.cli import main

main()
