"""Small synthetic corpora and pure-Python reference text functions for the tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
_SYLLABLES = (
    "an ber cho di el fu ga hin ïs jo ka lum mé no or pra qui ros sta tu".split()
)
_FUNCTION_WORDS = "the of a to in is and on".split()


def generate_prose(seed, n_words, words_per_line=40):
    """Generate synthetic sentences with frequent short words and rare long ones."""
    rng, parts = random.Random(str(seed)), []
    for position in range(1, n_words + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else word
        parts.append(
            word
            + (
                ".\n"
                if position % words_per_line == 0
                else ". " if position % 11 == 0 else " "
            )
        )
    return "".join(parts).strip()


def junk(seed):
    """Generate corrupted text; the seed selects the type of corruption."""
    clean_words = generate_prose(seed, 80).split()
    variants = (
        [f"{word.upper()}!!" for word in clean_words],
        [f"{word}###" for word in clean_words],
        [f"{word} |" for word in clean_words if len(word) > 4],
        [word for word in clean_words[:8] for _ in range(15)],
    )
    return " ".join(variants[seed % 4])


EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "a"),
    (9003, " \t\r\n\x0b\x0c\n", "en", ""),
    (9004, "Ünï 😀 İK x y\x00z\x85 Ünï", None, "é"),
    (9005, "one", "en", "a"),
    (9006, generate_prose(-1, 30_000), "en", "a"),
    (9007, "x" * 40_000, "en", "b"),
    (9008, "tie " * 500, "de", "b"),
    (9009, generate_prose(-2, 50), "en", None),
    (9009, generate_prose(-2, 50), "en", None),
    (None, generate_prose(-3, 50), "en", "a"),
    (-(2**63), generate_prose(-4, 50) + "\n", "en", "a"),
]


def make_document_rows(texts):
    return [
        (doc_id, text, "en", "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)
    ]


def create_documents_df(spark, rows):
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), DOCUMENT_SCHEMA
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()
