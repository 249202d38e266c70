"""Small test corpora and related helpers. All texts defined here are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from hingeline.sources.tables import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12 345 !!!",
    "x",
    "It's 5 o'clock,  isn't it?\r\n\r\n  Yes.  No  ... maybe\x1c \x00 ",
    "Ünïcödé Straße ẞ İ K 😀 日本語のテキスト é, fin",
    "before <|endoftext|> after<|endoftext|>",
    "a" * 3000,
    "ab " * 40_000,
]
# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "kept row found count id key bucket hash length start score ids spans leader".split()


def make_random_text(seed, n_words):
    rng = random.Random(seed)
    syllables = "ba ke li mo nu ra te vi zo é".split()
    return " ".join("".join(rng.choices(syllables, k=4)) for _ in range(n_words))


def make_documents_df(spark, rows):
    """Build a multi-partition DataFrame of ``(doc_id, text)`` rows plus ``CONFLICTING_COLUMNS``."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string").repartition(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def read_texts(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def write_documents(data_dir, rows):
    """Write ``(doc_id, text, lang)`` rows to ``documents.parquet`` and return its directory."""
    schema = pa.schema(
        {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
        | {"n_chars": "int64"}
        | dict.fromkeys(CONFLICTING_COLUMNS, "string")
    )
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "n_chars": len(text) if text else None,
        }
        for doc_id, text, lang in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, schema), f"{data_dir}/documents.parquet"
    )
    return str(data_dir)


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
