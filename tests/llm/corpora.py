"""Small synthetic corpora for tests."""

import random

import pyarrow as pa

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()
# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score found shard slot payload version start end kind owner repository fingerprint component_id n_rows "
    "n_tokens epoch weight n_draws group_key size toxic held_out item_id stays repeat_no number values odd.`name"
).split()


def random_text(n_words, seed, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 2, 2, 3])))
        for _ in range(n_words)
    )


def documents(spark, rows):
    """Build a DataFrame from texts (assigned ids starting at 0) or ``(doc_id, text[, lang[, source]])`` tuples."""
    rows = [
        (*row, None, None)[:4] if isinstance(row, tuple) else (i, row, None, None)
        for i, row in enumerate(rows)
    ]
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat("mine", len(rows)))
    return spark.createDataFrame(table).coalesce(3)


LONG_TEXT = random_text(120_000, "long")
EDGE_CASE_ROWS = [
    (-(2**63), random_text(70, 1), "aa", "one"),
    (1, None, None, None),
    (2, "", "aa", ""),
    (3, " \t\r\n\x0b\x0c", None, "one"),
    (4, "solo", "aa", None),
    (5, "Ünï çödé joined 😀 漢字 \x00 İß", "bb", "two"),
    (6, random_text(90, 2), "aa", "two"),
    (6, random_text(90, 2), "aa", "two"),
    (7, random_text(90, 2), "aa", "one"),
    (8, LONG_TEXT, "aa", "one"),
    (9, "again " * 500, "aa", "two"),
    (10, "12 34 -- 56", "aa", "two"),
    (2**63 - 1, "again " * 300 + random_text(70, 1), "aa", "one"),
]
# A row with a null doc_id, which every operator drops.
NULL_ID_ROW = (None, random_text(90, 2), "aa", "one")


def make_edge_case_documents(spark):
    return documents(spark, [*EDGE_CASE_ROWS, NULL_ID_ROW])


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
