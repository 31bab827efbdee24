"""Synthetic training data for the span tagger, for users without labelled data. All values are randomly generated.

The examples mix PII in formats that the regex patterns miss with non-PII numbers and codes as hard negatives.
"""

from __future__ import annotations

import random
import string

from skilltide.llm.pii_patterns import Span, passes_luhn

Example = tuple[str, list[Span]]

# Templates and typical context prefixes for each PII kind. In a template, # is a digit, ~ a digit
# from 2 to 9, W a word, T a top-level domain, B an octet, H a hex group, K a key and C a card number.
ENTITY_TEMPLATES = {
    "email": [
        "W@W.T",
        "W.W@W.T",
        "W.W##@W.W.T",
        "W.##@W#.W.T",
        "W @ W.T",
        *(
            f"{name}{at}W{f'{dot}W' * n_subdomains}{dot}T"
            for at, dot in (
                (" at ", " dot "),
                (" [at] ", " [dot] "),
                (" (at) ", " (dot) "),
                ("(at)", "(dot)"),
            )
            for name in ("W", "W.W", f"W{dot}W")
            for n_subdomains in (0, 1)
        ),
    ],
    "ip": ["B.B.B.B", "H:H:H:H:H:H:H:H", "H:H::H:H", "H:H:H::H"],
    "card": ["C"],
    "phone": [
        "+# (~##) ###-####",
        "(~##) ###-####",
        "~##-###-####",
        "~##.###.####",
        "+## ## #### ####",
        "+###########",
    ],
    "secret": ["K", "K", "K", "W-W-K", "K/K+K", "K.K.K"],
}
SECRET_NAMES = ("token", "api_key", "password", "secret")
CONTEXT_PREFIXES = {
    "email": ["write to ", "mail: ", "contact "],
    "ip": ["from ", "host ", "ip: "],
    "card": ["card ", "paid with ", "visa: "],
    "phone": ["call ", "phone: ", "tel. "],
    "secret": [
        "Bearer ",
        *(
            name + separator
            for name in SECRET_NAMES
            for separator in (' = "', "=", ": ", '": "')
        ),
    ],
}
# Templates that count as PII only after one of the kind's context prefixes.
PREFIXED_TEMPLATES = {"phone": ["~#########", "0## #### ####", "~## ### ####"]}
# Negative templates; N is a long number that fails the Luhn check, and X is an out-of-range octet.
NON_PII_TEMPLATES = [
    "N",
    "N",
    "N N",
    "#",
    "##",
    "####",
    "######",
    "~#########",
    "#.#",
    "#.##.#",
    "v#.#.#",
    "X.B.B.B",
    "B.B.X.B",
    "B.B.B.X",
    "20##-0#-1#",
    "##/##/####",
    "##:##",
    "##:##:##",
    "##:##:##:##",
    "$#,###.##",
    "##%",
    "19##-20##",
    "(####)",
    "# ## ###",
    "#### #### ####",
    "B B B B B B B B B",
    "X X X X X X X",
    "##### ### ###### ## ##### ####",
    "##.## ###.## #.## ####.## ###.##",
    "978-#-###-#####-#",
    "W-W #.#",
    "W##",
    "@W",
    "at W",
    "W dot W",
    "W dot T",
    "at ## W",
    "commit K",
    "K",
    "W(K)",
    'W = "K"',
    "W: K",
    "WWWW",
    "W::W",
    "https://W.T/W/####",
    "W.W",
    "+#",
    "+## ##",
    "W at the dot T",
    "at the dot T",
    *(f"{name}{suffix}" for name in SECRET_NAMES for suffix in (" WWWW", " = ##")),
]
FILLER_WORDS = "the of and to in is was for with at by on de la que der und le et number order page version".split()


def generate_synthetic_examples(count: int = 3000, seed: int = 0) -> list[Example]:
    """Generate ``count`` short texts with labelled spans. The output is deterministic for a given ``seed``."""
    rng = random.Random(seed)
    return [_random_example(rng) for _ in range(count)]


def _random_example(rng: random.Random) -> Example:
    text, spans = _random_filler(rng), []
    for _ in range(rng.choice((1, 1, 2))):
        if rng.random() < 0.45:
            text += _render_template(rng, rng.choice(NON_PII_TEMPLATES))
        else:
            kind = rng.choice(list(ENTITY_TEMPLATES))
            prefix = (
                rng.choice(CONTEXT_PREFIXES[kind])
                if kind == "secret" or rng.random() < 0.3
                else ""
            )
            value = _render_template(
                rng,
                rng.choice(
                    ENTITY_TEMPLATES[kind]
                    + (PREFIXED_TEMPLATES.get(kind, []) if prefix else [])
                ),
            )
            spans.append(Span(kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value + '"' * prefix.endswith('"')
        text += rng.choice(
            (" ", " ", " ", ". ", ", ", "\n", " | ", "!! ")
        ) + _random_filler(rng)
    return text, spans


def _random_filler(rng: random.Random) -> str:
    words = [
        rng.choice(FILLER_WORDS) if rng.random() < 0.4 else _random_word(rng)
        for _ in range(rng.randint(0, 3))
    ]
    cased_words = [word.title() if rng.random() < 0.15 else word for word in words]
    return "".join(
        word + rng.choice((" ", " ", " ", ", ", ". ")) for word in cased_words
    )


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 11)))


def _random_card_number(rng: random.Random, valid: bool) -> str:
    length = rng.choice((15, 16, 16, 16, 19))
    while (
        passes_luhn(digits := str(rng.randrange(10 ** (length - 1), 10**length)))
        != valid
    ):
        continue
    return rng.choice(("", "", " ", "-")).join(
        digits[start : start + 4] for start in range(0, length, 4)
    )


def _random_secret_key(rng: random.Random) -> str:
    alphabet = rng.choice(
        ("0123456789abcdef", string.ascii_letters + string.digits, string.ascii_letters)
    )
    return "".join(rng.choices(alphabet, k=rng.randint(20, 48)))


def _render_template(rng: random.Random, template: str) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": lambda: str(rng.randint(2, 9)),
        "W": lambda: _random_word(rng),
        "T": lambda: rng.choice(("com", "org", "net", "edu", "io", "de", "fr")),
        "B": lambda: str(rng.randrange(256)),
        "X": lambda: str(rng.randrange(256, 1000)),
        "H": lambda: f"{rng.randrange(1 << 16):x}",
        "K": lambda: _random_secret_key(rng),
        "C": lambda: _random_card_number(rng, True),
        "N": lambda: _random_card_number(rng, False),
    }
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
