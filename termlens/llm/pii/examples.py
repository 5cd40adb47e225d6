"""Synthetic labelled training examples for the built-in model. All values are randomly generated, not real PII."""

from collections.abc import Iterator
from random import Random
from string import ascii_lowercase, digits

from termlens.llm.pii.candidates import COMMON_TLDS, CUES, NON_PII_CUES, UNITS
from termlens.llm.pii.rules import Span, extract_digits, passes_luhn

# Template placeholders: # is a digit, N a digit from 2 to 9, O an octet (0-255), H one to four hex digits, W a word,
# U an accented word, T a common top-level domain, Y a year, M a month, L a valid Luhn check digit, X an invalid one.

# Formats that are PII unless the context indicates otherwise.
_DISTINCTIVE_TEMPLATES = {
    "email": (
        *(
            "W@W.T",
            "U.##@W#.W.T",
            "W.U@W.T",
            "U@U.T",
            "W @ W.T",
            "W [at] W [dot] T",
            "W.W(at)W(dot)T",
        ),
        *(
            "W[at]W.T",
            "W (at) W.W.T",
            "W at W dot T",
            "W## at W dot W dot T",
            "W@W[.]T",
        ),
    ),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "2###:H:H:H:H:H:H:H",
        "2a0#:H::H",
        "2###:H:H::H:H",
        "fe80::H:H",
    ),
    "card": (
        *("4##############L", "4### #### #### ###L", "5###-####-####-###L"),
        *("4###.####.####.###L", "37## ###### ####L"),
    ),
    "phone": (
        *(
            "(N##) N##-####",
            "(N##)N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
            "+1 (###) N##-####",
        ),
        *(
            "+N# ## ### ####",
            "+N# ### #######",
            "+N##########",
            "(+N#) ### ### ###",
            "0N ## ## ## ##",
        ),
        *(
            "0N.##.##.##.##",
            "(0N#) #### ####",
            "0N# #### ####",
            "0N##/#######",
            "00N# ## #######",
        ),
    ),
}

# Formats that are PII only when preceded by a context keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ("4##############X", "N### #### #### ###X", "N###-####-####-###X"),
    "phone": (
        "N#########",
        "0N#########",
        "N##-####",
        "N## ### ###",
        "N## ## ## ##",
        "N## N## ####",
        "0N# #######",
    ),
}

_NON_PII_TEMPLATES = (
    *(
        "###############X",
        "#############",
        "########",
        "978-#-###-#####-#",
        "Y-M-M",
        "M.M.Y",
        "M/M/Y",
        "Y-Y",
    ),
    *(
        "Y-M-M M:M:M",
        "M:M:M",
        "#:##:##",
        "N.###.###",
        "N# ### ###",
        "N###.####",
        "#.########",
        "#####-####",
    ),
    *(
        "O O O O O O",
        "Y Y Y Y",
        "## # ### ## #",
        "N#.# N#.# N#.#",
        "##.#.9##.#",
        "N##.9##.O.O",
        "##:##:##:##:##:##",
    ),
    *(
        "W[#::#]",
        "W at W dot W",
        "W @ W.W",
        "W@#.#.#",
        "## @ #.##",
        "###############X ###############X",
    ),
)

_PREFIX_TEMPLATES = ("", "W ", "W W. ", "U W, W ", "W\n", "W | ", "W at ")
_SEPARATOR_TEMPLATES = (" ", " ", " W ", ". W W ", ", U W W ", "\n", "! ", " at W ")


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield text snippets and their PII spans. Each has one to three values, adjacent or separated by filler words."""
    rng = Random(seed)
    for _ in range(count):
        text = _fill_template(rng.choice(_PREFIX_TEMPLATES), rng)
        spans = []
        for _ in range(rng.choice((1, 1, 2, 3))):
            prefix, template, kind, suffix = _sample_case(rng)
            text = text + prefix
            value = _fill_template(template, rng)
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += (
                value + suffix + _fill_template(rng.choice(_SEPARATOR_TEMPLATES), rng)
            )
        yield text, spans


def _sample_case(rng: Random) -> tuple[str, str, str | None, str]:
    """Sample ``(prefix, template, kind, suffix)`` for one value. ``kind`` is None if the value is not PII."""

    def sample_cue(cues: tuple[str, ...]) -> str:
        return rng.choice(cues) + _fill_template(
            rng.choice((" ", ": ", " W ", ". ")), rng
        )

    draw = rng.random()
    if draw < 0.4:
        kind = rng.choice([*_DISTINCTIVE_TEMPLATES, "phone"])
        return (
            rng.choice(("", sample_cue(CUES[kind]))),
            rng.choice(_DISTINCTIVE_TEMPLATES[kind]),
            kind,
            "",
        )
    kind = rng.choice([*_AMBIGUOUS_TEMPLATES, "phone"])
    if draw < 0.55:
        return sample_cue(CUES[kind]), rng.choice(_AMBIGUOUS_TEMPLATES[kind]), kind, ""
    if draw < 0.6:
        return (
            sample_cue(NON_PII_CUES),
            rng.choice(("N##-N##-####", "N##.N##.####", "0N##/#######")),
            None,
            "",
        )
    template = rng.choice(
        _AMBIGUOUS_TEMPLATES[kind] if draw < 0.75 else _NON_PII_TEMPLATES
    )
    prefix = rng.choice(("", "", "$", sample_cue(NON_PII_CUES)))
    return prefix, template, None, rng.choice(("", "", f" {rng.choice(UNITS)}"))


def _fill_template(template: str, rng: Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))

    generators = {
        "#": lambda: rng.choice(digits),
        "N": lambda: rng.choice(digits[2:]),
        "O": lambda: str(rng.randrange(256)),
        "H": lambda: f"{rng.getrandbits(rng.choice((8, 16, 16))):x}",
        "W": generate_word,
        "U": lambda: generate_word()
        + rng.choice("éüñçß")
        + rng.choice(("", generate_word())),
        "T": lambda: rng.choice(COMMON_TLDS),
        "Y": lambda: str(rng.randint(1950, 2030)),
        "M": lambda: f"{rng.randint(1, 12):02}",
        "L": lambda: next(
            digit for digit in digits if passes_luhn(extract_digits(value) + digit)
        ),
        "X": lambda: rng.choice(
            [
                digit
                for digit in digits
                if not passes_luhn(extract_digits(value)[-15:] + digit)
            ]
        ),
    }
    value = ""
    for char in template:
        value += generators[char]() if char in generators else char
    return value
