"""Generates labelled sentences by inserting synthetic PII into text from an unannotated corpus.

Context words come from the corpus so that the model learns what its ordinary text looks like.
Non-PII numbers are also inserted, without a label, as negative examples.
"""

from __future__ import annotations

import random
import re
import string
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinmart.llm.checksums import passes_luhn, passes_mod97
from spinmart.llm.sampling import bounded_sample
from spinmart.llm.span_features import ANCHOR
from spinmart.llm.text import make_elementwise_udf, sanitize_text

# Maps each entity kind to its pipe-delimited prefixes and value templates. `#` is any digit,
# `%` is a non-zero digit, and `{...}` is a placeholder filled by `_sample_placeholder_value`.
_TEMPLATES = {
    "email": (
        "|||mail |contact |e-mail: |write to ",
        "{word}@{word}.{domain}|{word}.{word}@{word}.{domain}|{word}.##@{word}#.{word}.{domain}"
        "|{Word}_{word}##@{word}-{word}.{domain}|{word}+{word}@{word}.{word}.{domain}",
    ),
    "ip": (
        "|||from |host |IP address ",
        "{octet}.{octet}.{octet}.{octet}|{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}"
        "|2001:{hex}::{hex}|{hex}:{hex}:{hex}::{hex}:{hex}",
    ),
    "card": ("||card |card number: |paid with ", "{card}"),
    "phone": (
        "|||call |phone: |Tel. |mobile |fax |reach me at ",
        "+% (###) ###-####|(%##) ###-####|%##-###-####|%##.###.####|+%# ## #### ####"
        "|0%# #### ####|0% ## ## ## ##|+%##########|1-%##-###-####",
    ),
    "ssn": ("|SSN |SSN: |social security number ", "###-##-####"),
    "iban": ("|IBAN |IBAN: |account |transfer to ", "{iban}"),
    "birthdate": (
        "born |born on |date of birth: |DOB: |DOB |birthday ",
        "{year}-0%-{day}|{day}/0%/{year}|{day}.0%.{year}|{day} {month} {year}"
        "|{month} {day}, {year}",
    ),
    "address": (
        "|at |lives at |address: |ship to ",
        "%# {Word} {street}|%## {Word} {street}|% {Word} {Word} {street}|%### {Word} {street}",
    ),
    "name": (
        "Mr. |Mr |Mrs. |Mrs |Ms. |Ms |Dr. |Dr |Prof. |Dear |Herr |Frau |Mme |Name: |my name is ",
        "{Word}|{Word} {Word}|{Word} {Word}|{Word} {Word}-{Word}",
    ),
    None: (
        "||||in |on |at |from |version |page |order |ISBN |total: |released on |since |No. ",
        "{year}|%|%#|%##|%.#|%.#.##|%#.##|%,###|%,###,###|%#:##|%#:##:##|{year}-{year}|%####"
        "|%#######|%#########|{number}|{number}|978-#-##-######-#|%##.9##.3##.%#|%##-%##|% of %#"
        "|{year}-0%-{day}|{day}/0%/{year}|{day}.0%.{year}|{day} {month} {year}|%# %## %# %###"
        "|{month} {day}, {year}|{Word} %.#|%# {Word} {Word}|{hex}{hex}{hex}{hex}|@{word}|%## %##",
    ),
}
_CHOICES = {
    "domain": "com org net edu de fr es io".split(),
    "street": "Street St Road Rd Avenue Ave Lane Drive Boulevard Way Court Place".split(),
    "month": (
        "January February March April May June July August September October November December"
    ).split(),
}
_NON_PII_WEIGHT = 7
_CONTEXT_WORDS = 12
_MAX_WORD_LENGTH = 39


def generate_synthetic_examples(
    docs: DataFrame, count: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of `text` and `spans`, with context from up to `count // 4` documents."""
    words = F.split(sanitize_text(), r"\s+")
    doc_hash = F.xxhash64("doc_id", "text", F.lit(seed))
    start = 1 + F.pmod(
        doc_hash, F.greatest(F.array_size(words) - _CONTEXT_WORDS, F.lit(1))
    )
    excerpt = F.slice(words, start.cast("int"), _CONTEXT_WORDS)
    context_words = F.filter(excerpt, lambda word: F.length(word) <= _MAX_WORD_LENGTH)
    sample = bounded_sample(docs.select("doc_id", "text"), doc_hash, count // 4)
    contexts = sorted(row[0] for row in sample.select(context_words).collect()) or [[]]

    return_type = "text string, spans array<struct<kind: string, start: int, end: int>>"
    generate_udf = make_elementwise_udf(
        partial(planted_example, carriers=contexts), return_type
    )
    example_ids = docs.sparkSession.range(count)
    return example_ids.select(
        generate_udf(F.xxhash64("id", F.lit(seed))).alias("example")
    ).select("example.*")


def planted_example(
    lot: int, carriers: list[list[str]]
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return a sentence containing one or two synthetic values, along with its PII spans.

    Args:
        lot: Random seed for this example.
        carriers: Lists of context words, one of which is sampled to surround the values.
    """
    rng = random.Random(lot)
    words = [word for word in rng.choice(carriers) if not ANCHOR.search(f"{word} a")]
    weights = [1 if kind else _NON_PII_WEIGHT for kind in _TEMPLATES]
    text, spans = "", []
    for kind in rng.choices(list(_TEMPLATES), weights, k=rng.randint(1, 2)):
        prefix, template = (
            rng.choice(options.split("|")) for options in _TEMPLATES[kind]
        )
        value = re.sub(
            r"#|%|\{(\w+)\}",
            lambda match: _sample_placeholder_value(match[1] or match[0], rng),
            template,
        )
        n_leading_words = rng.randint(0, 4)
        text += "".join(f"{word} " for word in words[:n_leading_words]) + prefix
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + rng.choice([" ", " ", " ", ", ", ". ", ".\n", "; ", "! "])
        words = words[n_leading_words:]
    return (text + " ".join(words[: rng.randint(0, 3)])).rstrip(), spans


def _sample_placeholder_value(placeholder: str, rng: random.Random) -> str:
    def sample_digits(count: int) -> str:
        return "".join(rng.choices(string.digits, k=count))

    def format_groups_of_four(value: str, separators: list[str]) -> str:
        return rng.choice(separators).join(re.findall(".{1,4}", value))

    match placeholder:
        case "#" | "%":
            return str(rng.randint(placeholder == "%", 9))
        case "word" | "Word":
            word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            return word if placeholder == "word" else word.capitalize()
        case "octet":
            return str(rng.randint(0, rng.choice([9, 99, 255, 255])))
        case "hex":
            return f"{rng.getrandbits(rng.choice([4, 16, 16, 16])):x}"
        case "day":
            return str(rng.randint(1, 28))
        case "year":
            return str(rng.randint(1930, 2029))
        case "card" | "number":
            body = rng.choice("3456") + sample_digits(rng.choice([13, 14, 14]))
            check_digits = [
                digit
                for digit in string.digits
                if passes_luhn(body + digit) == (placeholder == "card")
            ]
            number = body + rng.choice(check_digits)
            if len(number) == 15:
                return rng.choice(["", " ", "-"]).join(
                    [number[:4], number[4:10], number[10:]]
                )
            return format_groups_of_four(number, ["", " ", "-"])
        case "iban":
            layouts = [("DE", "", 18), ("FR", "", 23), ("GB", "BANK", 14)]
            country, bank, length = rng.choice(layouts)
            body = bank + sample_digits(length)
            candidates = (f"{country}{checksum:02}{body}" for checksum in range(2, 99))
            return format_groups_of_four(
                next(filter(passes_mod97, candidates)), ["", " "]
            )
    return rng.choice(_CHOICES[placeholder])
