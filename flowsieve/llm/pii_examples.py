"""Synthetic training data for fitting the span model on an unannotated corpus.

Synthetic PII values in a variety of formats are inserted into excerpts from the corpus, along with
hard negatives such as dates, prices and checksums.
"""

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from flowsieve.llm.pii_patterns import Span, luhn_sum
from flowsieve.llm.samples import sample_rows
from flowsieve.llm.texts import select_id_and_text, map_blocks
from flowsieve.runtime import materialize

CONTEXT_CHARACTERS = 400
EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Templates per PII kind; None holds the hard negatives. Placeholders: # digit, % hex digit,
# * alphanumeric, ~ word, ^ top-level domain, & number up to 255, ! valid Luhn check digit,
# ? invalid check digit.
TEMPLATES = {
    "email": (
        "~@~.^",
        "~.~@~.^",
        "~##@~.~.^",
        "~.##@~#.~.^",
        "~_~@~-~.^",
        "~ @ ~.^",
        "~ at ~ dot ^",
        "~.~ at ~ dot ^",
        "~ dot ~ at ~ dot ^",
        "~ [at] ~ [dot] ^",
        "~.~ [at] ~ [dot] ^",
        "~(at)~(dot)^",
        "~ (at) ~ (dot) ^",
        "~@~[.]^",
    ),
    "ip": (
        "&.&.&.&",
        "&.&.&.&",
        "&[.]&[.]&[.]&",
        "& dot & dot & dot &",
        "2001:%%%::%%%%:%%%:%%%%",
        "%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%:%%%%",
    ),
    "card": (
        "4##############!",
        "5### #### #### ###!",
        "4###-####-####-###!",
        "4###.####.####.###!",
        "37## ###### ####!",
        "5###/####/####/###!",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## ### #######",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "### ### ####",
        "1-###-###-####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
    ),
    "secret": ("%" * 32, "%" * 40, "%" * 64, "#" + "*" * 23, "#" + "*" * 39),
    None: (
        "19##",
        "20##-0#-1#",
        "1#.0#.20##",
        "#/##/20##",
        "##:##",
        "##:##:##",
        "#.#",
        "v#.##.#",
        "$#,###.##",
        "#,###,###",
        "# ### ###",
        "##",
        "###",
        "#####",
        "##-##",
        "19##-20##",
        "(19##)",
        "978-#-###-#####-#",
        "3##.4##.5##.6##",
        "&.&.9##.&",
        "#.#.#.#.#",
        "@~",
        "~#",
        "~ dot ~",
        "at ##",
        "#" * 8,
        "#" * 10,
        "#" * 12,
        "%" * 8,
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "###############?",
        "###############?",
        "#### #### #### ###?",
        "####-####-####-###?",
        "####.####.####.###?",
    ),
}
# Text that may directly precede each kind. Only the prefix distinguishes a secret from a checksum.
CONTEXT_PREFIXES = {
    "email": ("", "", "email ", "mail: ", "contact ", "write to ", "<"),
    "ip": ("", "", "ip ", "host: ", "from ", "server "),
    "card": ("", "", "card ", "visa: ", "card number "),
    "phone": ("", "", "call ", "tel: ", "phone ", "fax ", "mobile: ", "me at "),
    "secret": (
        'token = "',
        "token: ",
        "token=",
        "api_key=",
        "key = '",
        'secret = "',
        "secret: ",
        "password: ",
        'password = "',
        "Bearer ",
    ),
    None: (
        "",
        "",
        "",
        "",
        "version ",
        "order ",
        "page ",
        "on ",
        "from ",
        "commit ",
        "sha256: ",
        'id = "',
        "hash=",
        "checksum = '",
    ),
}
TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "uk")
TRAILING_PUNCTUATION = ("", "", "", "", ".", ",", ")", ";", "!", '"', "'")


def generate_synthetic_examples(
    docs: DataFrame, count: int = 4_000, seed: int = 42
) -> DataFrame:
    """Generate about ``count`` short rows of ``text`` and ``spans`` from at most ``count`` docs."""
    max_start = greatest(length("text") - CONTEXT_CHARACTERS, lit(1))
    start = pmod(F.hash("text"), max_start) + 1
    excerpts = select_id_and_text(docs).withColumn(
        "text", substring("text", start, CONTEXT_CHARACTERS)
    )
    contexts = sample_rows(excerpts, coalesce("doc_id", xxhash64("text")), count, seed)
    examples_per_doc = -(-count // max(docs.count(), 1))

    def generate_batch(block: pa.RecordBatch) -> list:
        examples = []
        for row_seed, text in zip(block["draw"].to_pylist(), block["text"].to_pylist()):
            words = [
                word for word in text.split() if not re.search("[0-9@]", word)
            ] or ["text"]
            rng = random.Random(row_seed)
            examples += [_generate_example(words, rng) for _ in range(examples_per_doc)]
        return [list(column) for column in zip(*examples)]

    return materialize(map_blocks(contexts, generate_batch, EXAMPLES_SCHEMA))


def _generate_example(
    words: Sequence[str], rng: random.Random
) -> tuple[str, list[Span]]:
    def sample_context() -> list[str]:
        start = rng.randrange(len(words))
        return list(words[start : start + rng.randint(0, 3)])

    text, spans = "", []
    for _ in range(rng.choice((1, 1, 2))):
        kind = rng.choice([*TEMPLATES, None, None])
        text = " ".join([text, *sample_context(), rng.choice(CONTEXT_PREFIXES[kind])])
        value = _fill_template(rng.choice(TEMPLATES[kind]), rng)
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value + rng.choice(TRAILING_PUNCTUATION)
    return " ".join([text, *sample_context()]), spans


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice(string.digits + "abcdef"),
        "*": lambda: rng.choice(string.digits + string.ascii_letters),
        "~": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9))),
        "^": lambda: rng.choice(TOP_LEVEL_DOMAINS),
        "&": lambda: str(rng.randrange(rng.choice((10, 100, 256, 256)))),
    }
    value = "".join(
        generators[char]() if char in generators else char for char in template
    )
    valid_check = -luhn_sum(re.sub("[^0-9]", "", value) + "0")
    invalid_check = valid_check + rng.randint(1, 9)
    return value.replace("!", str(valid_check % 10)).replace(
        "?", str(invalid_check % 10)
    )
