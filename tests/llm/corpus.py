"""Small test corpora. All texts, including any personal data in them, are synthetic."""

from random import Random

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two   WORDS \n",
    "12345 67 ... %%%",
    "Ünï  cödé   İß Я 漢字。🙂 é \x00 ▁marked ￿",
    "it's they'll  <|endoftext|> <s> x\n\n\ny",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sha ve on ith ul"
) -> str:
    """Generate synthetic sentences from randomly combined syllables."""
    rng = Random(seed)
    syllable_list = syllables.split()
    separators = [" "] * 10 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        + rng.choice(separators)
        for _ in range(num_words)
    )


def generate_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Generate rows covering edge-case and very long texts, a duplicate row, an id with two texts, and null ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, long_text_words),
        "ab" * 700,
        generate_text(2, 80),
    ]
    return [
        *enumerate(texts),
        (len(texts) - 1, texts[-1]),
        (3, generate_text(3, 40)),
        (None, generate_text(4, 40)),
        (None, texts[-1]),
    ]


def documents(spark, rows, conflicting_columns=()):
    """Create a multi-partition DataFrame with extra columns that may collide with an operator's internal names."""
    docs = create_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)
    return docs.selectExpr(
        "*", *[f"map('{name}', 1) AS `{name}`" for name in conflicting_columns]
    )
