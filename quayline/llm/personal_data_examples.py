"""Generate the default labelled training set for the PII tagger.

Sentences are built from templates and synthetic values; none describes a real person. They also
contain hard negatives such as dates, prices and version numbers, which are not labelled as PII.
"""

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

NUM_SENTENCES = 3000

# Value templates. Placeholders: 9 = digit, X = uppercase letter, h = hex digit, z = alphanumeric,
# Z = uppercase letter or digit, w = lowercase word, W = capitalised word.
VALUE_FORMATS = {
    "email": ["w@w.w", "w.w@w.w", "w99@w.w.w", "W.W@w-w.w", "w_w@w9.w", "w.99@w9.w.w"],
    "ip": [
        "199.199.9.9",
        "99.9.9.199",
        "199.99.199.99",
        "99.99.99.99",
        ":".join(["hhhh"] * 8),
    ],
    "card": [
        "9" * 16,
        "9" * 15,
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999 999999 99999",
    ],
    "phone": [
        "+9 (999) 999-9999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "+99 99 9999 9999",
        "+99999999999",
        "+9-999-999-9999",
    ],
    "account": ["999-99-9999", "XX" + "9" * 20, "XX99XXXX" + "9" * 14],
    "secret": [
        *("h" * 32, "h" * 40, "h" * 64, "z" * 32, "z" * 40),
        *("w_" + "z" * 36, "w-" + "z" * 24, "XXXX" + "Z" * 16),
    ],
    "name": ["W W"],
    "address": [
        "99 W Street",
        "999 W Avenue",
        "9 W Road",
        "9999 W Lane",
        "99 W Boulevard",
    ],
    "other": [
        *(
            "9",
            "99",
            "999",
            "9999",
            "99999",
            "9999999",
            "9.9",
            "9.99",
            "9.9.9",
            "v9.99.9",
            "99%",
        ),
        *(
            "9999-99-99",
            "99/99/9999",
            "99.99.9999",
            "99:99",
            "9999-9999",
            "9999 9999",
            "$9,999",
        ),
        *(
            "9,999,999",
            "(9999)",
            "(999)",
            "999-999",
            "XX",
            "XXX XX-XX 9.9",
            "X9",
            "w-w",
            "w's",
        ),
        *(
            "W W",
            "W W W",
            "W",
            "w://w.w/w/999",
            "w.w",
            "w_w",
            "w = 99",
            "w.w(w)",
            "|",
            "-",
            "#9",
        ),
        *(
            "wwwww",
            "Wwww",
            "XXXXXX",
            "w###",
            "W-9.9",
            "w@",
            "@w",
            "99 W",
            "W Street",
            "w: w",
        ),
    ],
}
# Phrases that may precede a value. Names are only recognised after one of these.
CONTEXT_PHRASES = {
    "email": ["", "", "write to", "Email:"],
    "ip": ["", "", "from host", "IP"],
    "card": ["", "", "card number", "paid by card"],
    "phone": ["", "", "call", "Phone:", "Tel."],
    "account": ["", "SSN", "IBAN:", "account"],
    "secret": [
        "",
        "token =",
        "secret:",
        "api key",
        "password =",
        "Bearer",
        "API_KEY =",
        "key:",
    ],
    "name": ["Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Dear", "my name is", "Name:"],
    "address": ["", "lives at", "Address:"],
    "other": ["", "", "", "Version", "in", "page"],
}
FILLER_WORDS = (
    "the of and to in is was for with that on as by it from this are be we they report city "
    "water history number name token key secret account card call address street road phone "
    "password dear email international general public licensed under"
).split()

_ALPHABETS = {
    "9": digits,
    "X": ascii_uppercase,
    "h": digits + "abcdef",
    "z": ascii_letters + digits,
    "Z": ascii_uppercase + digits,
}


def generate_labelled_examples(
    spark: SparkSession, num_sentences: int = NUM_SENTENCES, seed: int = 0
) -> DataFrame:
    """Generate synthetic rows of ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``)."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_sentence(rng) for _ in range(num_sentences)])
    )


def _generate_sentence(rng: random.Random) -> dict:
    text, spans = _generate_filler_text(rng), []
    for kind in rng.choices([*VALUE_FORMATS, *["other"] * 6], k=rng.randint(1, 2)):
        text += f" {rng.choice(CONTEXT_PHRASES[kind])} "
        prefix, suffix = rng.choice(
            [("", ""), ("", ""), ("", ""), ("", ","), ("", "."), '""']
        )
        value = re.sub(
            "[9XhzZwW]",
            lambda match: _fill_placeholder(match[0], rng),
            rng.choice(VALUE_FORMATS[kind]),
        )
        text += prefix
        if kind != "other":
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += f"{value}{suffix} {_generate_filler_text(rng)}"
    return {"text": text, "spans": spans}


def _generate_filler_text(rng: random.Random) -> str:
    formatters = (*[str] * 6, str.title, "{}.".format, "{},".format)
    words = rng.choices(FILLER_WORDS + ["w"] * len(FILLER_WORDS), k=rng.randint(0, 5))
    return " ".join(
        rng.choice(formatters)(_fill_placeholder(w, rng) if w == "w" else w)
        for w in words
    )


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    if placeholder in _ALPHABETS:
        return rng.choice(_ALPHABETS[placeholder])
    word = "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
    return word.title() if placeholder == "W" else word
