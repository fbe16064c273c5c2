"""Row-set comparison of a Spark result with a DuckDB result."""

import math

import duckdb
import pandas as pd

TABLES = ["weather_weekly", "scoring_weekly", "case_counts", "forecast_slots", "regions"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        try:
            return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
        except (TypeError, ValueError):
            return v
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)) or (hasattr(v, "dtype") and "int" in str(getattr(v, "dtype", ""))):
        return float(v)
    return v


def rows_equal(spark_df, duck_df: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_tol: float = 1e-9):
    cols = spark_df.columns
    left = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    dd = duck_df[cols]
    right = [tuple(_norm(None if pd.isna(v) else v) if not isinstance(v, (list, dict)) else v for v in rec) for rec in dd.itertuples(index=False)]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs duckdb {len(right)}"
    idx = [cols.index(k) for k in key]
    sort = lambda rows: sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in (r[i] for i in idx)))
    for a, b in zip(sort(left), sort(right)):
        for c, x, y in zip(cols, a, b):
            if x is None or y is None:
                assert x is None and y is None, f"{c}: {x!r} vs {y!r} in {a}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), f"{c}: {x!r} vs {y!r} in {a}"
            else:
                assert str(pd.Timestamp(x)) == str(pd.Timestamp(y)) if _is_time(x) else x == y, f"{c}: {x!r} vs {y!r} in {a}"


def _is_time(x):
    return hasattr(x, "year") and hasattr(x, "month")
