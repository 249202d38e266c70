"""Generate synthetic training examples for the secret tagger from an unlabelled corpus.

Passages sampled from the corpus provide the background text. Randomly generated credentials and
hard negatives (similar-looking non-secrets) are inserted into them. None of these values is real.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, substring, xxhash64

from hingeline.llm.documents import to_valid_utf8
from hingeline.llm.secret_rules import find_rule_spans

PASSAGE_CHARS = 320

# In a format, {name:low-high} expands to low to high random characters from the named alphabet.
ALPHABETS = {
    "digit": string.digits,
    "hex": string.digits + "abcdef",
    "lower": string.ascii_lowercase,
    "capital": string.ascii_uppercase,
    "upper": string.ascii_uppercase + string.digits,
    "alnum": string.ascii_letters + string.digits,
    "url": string.ascii_letters + string.digits + "-_",
    "base64": string.ascii_letters + string.digits + "+/",
}
# Credentials identifiable by format alone.
KEY_FORMATS = (
    "ghp_{alnum:36-36}",
    "github_pat_{alnum:22-22}_{alnum:59-59}",
    "glpat-{url:20-20}",
    "xoxb-{digit:11-13}-{digit:11-13}-{alnum:24-24}",
    "sk_live_{alnum:24-34}",
    "sk-{alnum:32-48}",
    "npm_{alnum:36-36}",
    "hf_{alnum:34-34}",
    "AIza{url:35-35}",
    "AKIA{upper:16-16}",
    "ASIA{upper:16-16}",
    "eyJ{url:17-33}.eyJ{url:30-60}.{url:43-43}",
    "{base64:40-40}",
    "{alnum:28-48}",
    "{hex:32-64}",
)
# Credentials identifiable only from context.
PASSWORD_FORMATS = (
    "{alnum:8-20}",
    "{capital:1-1}{lower:4-8}{digit:2-4}",
    "{hex:16-24}",
)
SECRET_CONFIG_TEMPLATES = (
    'password = "%s"',
    "passwd: %s",
    "pwd=%s;",
    "DB_PASS=%s",
    "the password is %s",
    "passphrase '%s'",
    '"client_secret": "%s",',
    "SECRET_KEY = '%s'",
    "aws_secret_access_key = %s",
    'token = "%s"',
    "api_key: %s",
    "x-api-key: %s",
    "Authorization: Bearer %s",
    "--password %s",
    "postgres://{lower:3-8}:%s@{lower:2-9}.example.org/{lower:3-8}",
)
KEY_BLOCK_TEMPLATE = "\n-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----\n"
KEY_BLOCK_FORMAT = "MII{base64:61-61}\n{base64:64-64}\n{base64:12-60}"
NON_SECRET_FORMATS = (
    "{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}",
    "commit {hex:7-12}",
    "#{hex:6-6}",
    "{lower:2-14}.{digit:1-3}@{lower:3-8}{digit:0-2}.example.com",
    "{capital:0-1}{lower:2-14}{digit:0-4}@example.org",
    "https://{lower:3-12}{digit:0-3}.example.com/{lower:2-14}/{lower:3-14}-{digit:1-6}.html",
    "/{lower:3-8}/{lower:3-10}/{capital:1-1}{lower:3-9}_{digit:1-4}.{lower:2-4}",
    "{digit:1-3}.{digit:1-3}.{digit:1-3}.{digit:1-3}",
    "+{digit:1-2}-{digit:3-3}-{digit:3-3}-{digit:4-4}",
    "({digit:3-3}) {digit:3-3}-{digit:4-4}",
    "{digit:4-4}-{digit:4-4}-{digit:4-4}-{digit:4-4}",
    "{digit:1-19}",
    "{capital:2-2}{digit:18-22}",
    "{digit:4-4}-{digit:2-2}-{digit:2-2}T{digit:2-2}:{digit:2-2}:{digit:2-2}Z",
    "v{digit:1-2}.{digit:1-2}.{digit:1-2}-rc{digit:1-1}",
    "{lower:3-6}{capital:1-1}{lower:3-8}{capital:1-1}{lower:3-8}{capital:1-1}{lower:3-8}",
    "{capital:3-9}_{capital:3-9}_{capital:3-9}",
    "{capital:1-1}{lower:4-8}{digit:1-4}",
    "{capital:8-45}",
    "{capital:0-1}{lower:12-60}",
)
NON_SECRET_CONFIG_TEMPLATES = (
    'name = "%s"',
    "{lower:3-9}: %s",
    '"{lower:2-9}": "%s",',
    "{capital:3-9}=%s",
)
PLACEHOLDERS = (
    "[SECRET]",
    "<your key>",
    "${DB_PASSWORD}",
    "****",
    "required",
    "null",
    "",
)

_SLOT_PATTERN = re.compile(r"\{(\w+):(\d+)-(\d+)\}")


class Example(NamedTuple):
    """A text and its secret spans, as end-exclusive code point offsets."""

    text: str
    spans: Sequence[tuple[int, int]]


def sample_passages(
    docs: DataFrame, n_passages: int, text_col: str = "text"
) -> list[str]:
    """Sample up to ``n_passages`` short passages by hash from all distinct texts.

    Each text yields one passage at an offset derived from its hash, so duplicates count once.
    """
    texts = docs.select(to_valid_utf8(text_col).alias("text")).withColumn(
        "hash", xxhash64("text")
    )
    start = pmod("hash", greatest(F.length("text") - PASSAGE_CHARS, lit(1))) + 1
    passages = texts.select(
        "hash", substring("text", start, PASSAGE_CHARS).alias("passage")
    )
    hashes = texts.select("hash").distinct().orderBy("hash").limit(n_passages)
    (max_hash,) = hashes.agg(F.max("hash")).first()
    sampled = (
        passages.where(col("hash") <= lit(max_hash))
        .distinct()
        .orderBy("hash", "passage")
    )
    return [row.passage for row in sampled.take(n_passages)]


def generate_synthetic_examples(
    passages: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Generate prose (from ``passages``) and config file examples with secrets and hard negatives.

    Passages that match a secret rule are excluded because their labels would be unreliable.
    """
    rng = random.Random(seed)
    clean_passages = [
        passage for passage in passages if not find_rule_spans(passage)
    ] or [""]
    examples = []
    for i in range(n_examples):
        if rng.random() < 0.2:
            segments = [_generate_snippet(rng) for _ in range(rng.randint(1, 5))]
            separator = "\n"
        else:
            segments = [
                (word, "", "")
                for word in clean_passages[i % len(clean_passages)].split(" ")
            ]
            separator = " "
            for _ in range(rng.randint(0, 3)):
                segments.insert(rng.randint(0, len(segments)), _generate_snippet(rng))
        text, spans = "", []
        for prefix, secret, suffix in segments:
            text += prefix
            if secret:
                spans.append((len(text), len(text) + len(secret)))
            text += secret + suffix + separator
        examples.append(Example(text, spans))
    return examples


def _generate_snippet(rng: random.Random) -> tuple[str, str, str]:
    """Return a random ``(prefix, secret, suffix)``, or ``(text, "", "")`` for a hard negative."""

    def expand_template(template: str) -> str:
        def generate_chars(slot: re.Match) -> str:
            length = rng.randint(int(slot[2]), int(slot[3]))
            return "".join(rng.choices(ALPHABETS[slot[1]], k=length))

        return _SLOT_PATTERN.sub(generate_chars, template)

    plain_templates = ("%s", "%s", "%s.", "%s,")
    kind_weights = {
        (True, KEY_FORMATS, plain_templates + NON_SECRET_CONFIG_TEMPLATES[:2]): 20,
        (True, KEY_FORMATS, SECRET_CONFIG_TEMPLATES): 10,
        (True, PASSWORD_FORMATS, SECRET_CONFIG_TEMPLATES): 13,
        (True, (KEY_BLOCK_FORMAT,), (KEY_BLOCK_TEMPLATE,)): 2,
        (False, NON_SECRET_FORMATS, plain_templates): 35,
        (False, NON_SECRET_FORMATS, NON_SECRET_CONFIG_TEMPLATES): 14,
        (False, PLACEHOLDERS, SECRET_CONFIG_TEMPLATES): 6,
    }
    ((is_secret, formats, templates),) = rng.choices(
        list(kind_weights), list(kind_weights.values())
    )
    prefix, suffix = expand_template(rng.choice(templates)).split("%s")
    value = expand_template(rng.choice(formats))
    return (prefix, value, suffix) if is_secret else (prefix + value + suffix, "", "")
