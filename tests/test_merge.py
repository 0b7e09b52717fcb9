"""Column imports (upsert and sync) against a sequential Python version that
applies the imports one by one, as the import screen does."""

import os

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fanlens.operators import merge

FIELDS = merge.FIELDS


def sequential(target_rows, import_rows, sync):
    """Apply imports in import_id order; return (rows as key -> list of field
    dicts with an 'old_id' or None, refused import ids)."""
    table = [dict(r, old_id=r["id"]) for r in target_rows]
    refused = []
    by_import = {}
    for r in import_rows:
        by_import.setdefault(r["import_id"], []).append(r)
    for imp in sorted(by_import):
        rows = by_import[imp]
        keys = [(r["datasource_name"], r["column_name"]) for r in rows]
        if len(keys) != len(set(keys)):
            refused.append(imp)
            continue
        count = {}
        for t in table:
            k = (t["datasource_name"], t["column_name"])
            count[k] = count.get(k, 0) + 1
        if any(count.get(k, 0) >= 2 for k in keys):
            refused.append(imp)
            continue
        for r in rows:
            k = (r["datasource_name"], r["column_name"])
            match = [t for t in table if (t["datasource_name"], t["column_name"]) == k]
            if match:
                for f in FIELDS:
                    if r[f] is not None:
                        match[0][f] = r[f]
            else:
                new = {"datasource_name": k[0], "column_name": k[1], "old_id": None}
                new.update({f: r[f] for f in FIELDS})
                table.append(new)
        if sync:
            listed = set(keys)
            sources = {k[0] for k in keys}
            table = [
                t for t in table
                if t["datasource_name"] not in sources or (t["datasource_name"], t["column_name"]) in listed
            ]
    return table, refused


def project(rows):
    return sorted(
        (r["datasource_name"], r["column_name"], r["old_id"] if r["old_id"] is not None else -1,
         *[r[f] for f in FIELDS])
        for r in rows
    )


def check(spark, target_rows, import_rows, sync, target_df, imports_df):
    want, want_refused = sequential(target_rows, import_rows, sync)
    fn = merge.sync_columns if sync else merge.upsert_columns
    result = fn(target_df, imports_df)
    got_rows = [r.asDict() for r in result.target.collect()]
    old_ids = {r["id"] for r in target_rows}
    for r in got_rows:
        r["old_id"] = r["id"] if r["id"] in old_ids else None
    assert project(got_rows) == project(want)
    new_ids = [r["id"] for r in got_rows if r["old_id"] is None]
    assert len(new_ids) == len(set(new_ids)) and not set(new_ids) & old_ids
    got_refused = sorted({r["import_id"] for r in result.refused.collect()})
    assert got_refused == sorted(want_refused)


@pytest.mark.parametrize("sync", [False, True])
@pytest.mark.parametrize("which", ["sf001", "odd_dir", "sf0001"])
def test_merge_matches_sequential_on_tables(spark, request, which, sync):
    d = request.getfixturevalue(which)
    target_rows = pq.read_table(os.path.join(d, "dataset_columns.parquet")).to_pylist()
    import_rows = pq.read_table(os.path.join(d, "column_imports.parquet")).to_pylist()
    check(
        spark,
        target_rows,
        import_rows,
        sync,
        spark.read.parquet(os.path.join(d, "dataset_columns.parquet")),
        spark.read.parquet(os.path.join(d, "column_imports.parquet")),
    )


def _rows(spark, target, imports):
    tcols = "id bigint, datasource_name string, column_name string, type string, groupby boolean, " \
        "filterable boolean, is_dttm boolean, verbose_name string, description string, changed_on timestamp"
    icols = "import_id bigint, datasource_name string, column_name string, type string, groupby boolean, " \
        "filterable boolean, is_dttm boolean, verbose_name string, description string, extra_json string"
    return spark.createDataFrame(target, tcols), spark.createDataFrame(imports, icols)


def test_sync_deletion_lifts_ambiguity(spark):
    # Key (a, x) is repeated in the target. Import 1 lists only (a, y), which
    # deletes both copies; import 2 can then insert (a, x) again.
    target = [
        (1, "a", "x", "STRING", None, None, None, None, None, None),
        (2, "a", "x", "STRING", None, None, None, None, None, None),
        (3, "a", "y", "DOUBLE", None, None, None, None, None, None),
        (4, "b", "z", "DOUBLE", None, None, None, None, None, None),
    ]
    imports = [
        (1, "a", "y", None, True, None, None, "Y", None, None),
        (2, "a", "x", "BIGINT", None, None, None, None, None, None),
        (2, "a", "y", None, None, True, None, None, None, '{"unknown": 1}'),
        (3, "b", "z", None, None, None, None, None, None, None),
        (3, "b", "z", "TEXT", None, None, None, None, None, None),
    ]
    t, i = _rows(spark, target, imports)
    trows = [dict(zip(t.columns, r)) for r in target]
    irows = [dict(zip(i.columns, r)) for r in imports]
    check(spark, trows, irows, True, t, i)
    check(spark, trows, irows, False, t, i)


def test_upsert_keeps_untouched_rows(spark):
    target = [(7, "a", "x", "STRING", True, None, None, "X", None, None)]
    imports = [(1, "a", "x", None, None, False, None, None, "d", None), (1, "c", "n", "DOUBLE", None, None, None, None, None, None)]
    t, i = _rows(spark, target, imports)
    out = {r["column_name"]: r for r in merge.upsert_columns(t, i).target.collect()}
    assert out["x"]["id"] == 7 and out["x"]["type"] == "STRING" and out["x"]["filterable"] is False
    assert out["x"]["verbose_name"] == "X" and out["x"]["description"] == "d"
    assert out["n"]["id"] == 8 and out["n"]["type"] == "DOUBLE" and out["n"]["groupby"] is None
    assert merge.upsert_columns(t, i).target.where(F.col("id") == 7).count() == 1


key = st.tuples(st.sampled_from(["a", "b"]), st.sampled_from(["x", "y", "z"]))


@settings(max_examples=12, deadline=None)
@given(
    st.lists(key, max_size=5),
    st.lists(st.tuples(st.integers(1, 4), key, st.sampled_from([None, "T1", "T2"])), max_size=8),
    st.booleans(),
)
def test_merge_matches_sequential_on_random_imports(spark, target_keys, import_rows, sync):
    target = [(i + 1, d, c, "S", None, None, None, None, None, None) for i, (d, c) in enumerate(target_keys)]
    imports = [(imp, d, c, t, None, None, None, None, None, None) for imp, (d, c), t in import_rows]
    t, i = _rows(spark, target, imports)
    trows = [dict(zip(t.columns, r)) for r in target]
    irows = [dict(zip(i.columns, r)) for r in imports]
    check(spark, trows, irows, sync, t, i)
