"""Compare a Spark result with reference SQL run on DuckDB.

Rows are compared as multisets (order-insensitive), decimals exactly, doubles
to a relative 1e-12, and column names and types must agree.
"""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd
import pyarrow as pa

from tallyhawk.plans.reference import reference_sql


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_reference(base_dir: str, name: str, as_of: int) -> pa.Table:
    return duck_connection(base_dir).execute(reference_sql(name, as_of)).to_arrow_table()


def _type_name(t: pa.DataType) -> str:
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_date32(t):
        return "date"
    if pa.types.is_timestamp(t):
        return "timestamp"
    return str(t)


def _spark_type_name(simple: str) -> str:
    return {"integer": "int", "long": "bigint"}.get(simple, simple)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes, decimal.Decimal)):
        return _norm(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.9e}"))
        elif isinstance(v, decimal.Decimal):
            out.append((1, f"{v:.6f}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _rows_of_arrow(table: pa.Table) -> list[tuple]:
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return sorted((tuple(_norm(v) for v in r) for r in zip(*cols)), key=_key)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-300)
    return a == b


def assert_matches(df, expected: pa.Table, check_types: bool = True) -> None:
    """Assert Spark DataFrame ``df`` equals ``expected`` as a multiset of rows."""
    assert df.columns == expected.column_names, (df.columns, expected.column_names)
    if check_types:
        got_types = [_spark_type_name(f.dataType.simpleString()) for f in df.schema.fields]
        want_types = [_type_name(f.type) for f in expected.schema]
        assert got_types == want_types, list(zip(df.columns, got_types, want_types))
    got = spark_rows(df)
    want = _rows_of_arrow(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert all(_same(a, b) for a, b in zip(g, w)), (g, w)


def assert_matches_reference(df, base_dir: str, name: str, as_of: int, **kw) -> None:
    assert_matches(df, run_reference(base_dir, name, as_of), **kw)
