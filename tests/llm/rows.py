"""Small tables made up for the tests of the corpus operators."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, source string, size string, shard string, row string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8)))
                    for _ in range(n))


def documents(spark):
    """Ordinary rows, near and exact copies, and odd ones: nulls, repeats, a very long text.

    ``size``, ``shard`` and ``row`` are extra columns whose names operators use themselves.
    """
    rng = random.Random(5)
    texts = [words(rng, rng.randint(30, 160)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[4] + " end", texts[5][:700] + " cut here"]
    texts += ["", " \n\t ", "é ÀB c <|endoftext|> it's 'S 🙂", "one", "one two", words(rng, 9000)]
    rows = [(i, t, f"s{i % 3}", "x", "y", "z") for i, t in enumerate(texts)]
    rows += [(None, None, None, None, None, None), (None, texts[0], None, "x", None, "z"),
             (3, None, "s0", None, "y", "z"), rows[7], rows[7]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "")
