"""Synthetic test corpora that cover edge-case rows."""

import random

import pyarrow as pa

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Names that the operators use for output or intermediate columns.
CLASHING_COLUMNS = (
    "row size group number node count label score spans part key _slice".split()
)


def make_random_text(seed, num_words):
    """Generate a text of random pseudo-words, determined by ``seed``."""
    rng = random.Random(seed)
    syllables = "ka ro mi té su na vo ße pe do ñu ga".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_texts():
    """Return texts by id: null, empty, blank, short, duplicate, very long and special-character."""
    texts = [
        None,
        None,
        "",
        " \t\n\v\f\r",
        "One",
        "one",
        "two words",
        "\0\0 nul",
        "ÀÉ İ àé",
    ]
    texts += [
        "no\N{NO-BREAK SPACE}break \N{GRINNING FACE}",
        *[make_random_text("copy", 60)] * 3,
    ]
    return dict(
        enumerate([*texts, make_random_text("long", 60_000), "x" * 3000], start=-3)
    )


def documents(spark, texts, sources=None):
    """A table of the texts, plus a row without an id, a repeated row and clashing columns."""
    rows = list(texts.items())
    rows += (
        [(None, "a row without an id"), rows[-1], (rows[-1][0], None)] if rows else []
    )
    doc_ids, doc_texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "text": pa.array(doc_texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(map((sources or {}).get, doc_ids), pa.string()),
        "n_chars": pa.nulls(len(rows), pa.int64()),
        **dict.fromkeys(CLASHING_COLUMNS, pa.repeat("clash", len(rows))),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def collect_by_id(df):
    """Collect rows into a dictionary keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component."""
    components = {}
    for start in sorted(nodes):
        frontier = [] if start in components else [start]
        components.setdefault(start, start)
        while frontier:
            node = frontier.pop()
            neighbors = [
                other
                for other in nodes
                if other not in components and has_edge(node, other)
            ]
            components.update(dict.fromkeys(neighbors, start))
            frontier += neighbors
    return components
