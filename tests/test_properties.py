"""Properties over generated catalogs: made-up identifiers with blanks, quotes, '#', '.', '/', Unicode."""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from catalog_rows import extracts
from metalog import model
from metalog.operators import objects as obj
from metalog.sources.extracts import Extracts

NAME = st.text(alphabet="ab#!.:/ 'é\"_pgP", min_size=1, max_size=6)
TYPES = st.sampled_from(["integer", "text", "VarChar", " text", "timestamp with time zone", "jsonb", None])
NULLS = st.sampled_from(["YES", "NO", "yes", None])

catalogs = st.fixed_dictionaries(
    {
        "hosts": st.lists(NAME, min_size=1, max_size=2),
        "schemas": st.lists(NAME, min_size=0, max_size=4),
        "tables": st.lists(st.tuples(st.integers(0, 3), NAME, st.sampled_from(["BASE TABLE", "VIEW", "FOREIGN"])), max_size=6),
        "columns": st.lists(st.tuples(st.integers(0, 5), NAME, st.integers(1, 4), TYPES, NULLS), max_size=12),
    }
)


def build(spark, c):
    sources = [(i + 1, h, f"db{i}", "p", "l", "g") for i, h in enumerate(c["hosts"])]
    schemata = [(1, s) for s in c["schemas"]]
    schemas = c["schemas"] or ["public"]
    tables = [(1, schemas[i % len(schemas)], t, tt) for i, t, tt in c["tables"]]
    columns = []
    for ti, name, pos, dtype, nullable in c["columns"]:
        if tables:
            _, s, t, _ = tables[ti % len(tables)]
            columns.append((1, s, t, name, pos, dtype, nullable))
            columns.append((1, s, t, name, pos, dtype, nullable))  # a retried copy
    return extracts(spark, sources, schemata, tables, columns), columns


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(catalogs)
def test_generated_catalogs(spark, c):
    ext, columns = build(spark, c)
    rows = obj.export_rows(ext, "corrected").select("name", "kind", "parent_entry", "item", "schema_name", "table_name").collect()
    names = {r.name for r in rows}
    assert all(r.parent_entry == "" or r.parent_entry in names for r in rows)
    for r in rows:
        item = json.loads(r.item)
        assert "\n" not in r.item
        if r.kind in ("table", "view"):
            fields = item["entry"]["aspects"][model.SCHEMA_ASPECT_KEY]["data"]["fields"]
            distinct = {(n, p, d, u) for (_, s, t, n, p, d, u) in columns if s == r.schema_name and t == r.table_name}
            assert Counter(f["name"] for f in fields) == Counter(n for (n, _, _, _) in distinct)
    spread = Extracts(
        sources=ext.sources.repartition(3),
        schemata=ext.schemata.repartition(4),
        tables=ext.tables.repartition(5),
        columns=ext.columns.repartition(7),
    )
    again = Counter(r.item for r in obj.export_rows(spread, "corrected").select("item").collect())
    assert again == Counter(r.item for r in rows)
