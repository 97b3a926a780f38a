"""Comparison helpers: DuckDB runs of reference SQL and order-free row matching."""

from __future__ import annotations

import math
import os


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from ``TEST_DATA_DIR``)."""
    return os.environ["TEST_DATA_DIR"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            v = v.replace(tzinfo=None)
        except TypeError:
            pass
        return v.isoformat()
    return v


def normalized_rows(rows, columns):
    out = [tuple(_norm(r[c]) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    return a == b


def assert_same_rows(spark_df, duck_rows, duck_cols):
    """Order-insensitive comparison of a Spark result with DuckDB rows.

    Floating-point values agree when they are within 1e-9 relative (or
    1e-5 absolute) of each other.
    """
    assert list(spark_df.columns) == list(duck_cols), (spark_df.columns, duck_cols)
    got = normalized_rows([r.asDict() for r in spark_df.collect()], spark_df.columns)
    want = normalized_rows([dict(zip(duck_cols, r)) for r in duck_rows], duck_cols)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not all(_close(x, y) for x, y in zip(g, w))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"


def duck(sql: str, base_dir: str, tables=("pnr_segments", "pnr_changes", "distance_master",
                                          "location_master", "backtrack_master")):
    """Run ``sql`` in DuckDB with each input table registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cur.fetchall(), cols
