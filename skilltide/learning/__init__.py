"""Machine learning models for posting text, pay and demand. Training and inference both run on the cluster."""
