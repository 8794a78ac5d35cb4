"""Repair of a warehouse without foreign keys, on a few made-up rows."""

from tickhouse import schemas
from tickhouse.plans import repair


def row(schema, **values):
    return tuple(values.get(field.name) for field in schema.fields)


def test_repair(spark, tmp_path):
    dims = {
        "dim_coin": [(5, "btc"), (2, "btc"), (3, "Btc"), (4, None), (9, "")],
        "dim_date": [(1, None), (2, "2025-01-02"), (3, "2025-01-02")],
        "dim_time": [(1, 0), (2, 5)],
        "dim_market": [(1, 1), (7, 99), (6, 99)],
    }
    tables = {}
    for name, (lookup, key) in schemas.DIMENSION_KEYS.items():
        rows = spark.createDataFrame(dims[name], f"{key} long, {lookup} string")
        missing = [f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in schemas.WAREHOUSE[name].fields if f.name not in rows.columns]
        kind = schemas.WAREHOUSE[name][lookup].dataType.simpleString()
        full = rows.selectExpr(key, f"cast({lookup} as {kind}) as {lookup}", *missing)
        tables[name] = full.select(*[f.name for f in schemas.WAREHOUSE[name].fields])
    facts = {  # fact id: keys stored, and what becomes of them
        1: ((5, 3, 2, 7), (2, 2, 2, 6)),
        2: ((3, 2, 1, 1), (3, 2, 1, 1)),
        3: ((4, 3, 1, 1), "unknown coin_key"),
        4: ((5, 1, 1, 1), "unknown date_key"),
        5: ((5, 2, None, 1), "no time_key"),
        6: ((9, 2, 1, 8), "unknown market_key"),
    }
    keys = ["coin_key", "date_key", "time_key", "market_key"]
    rows = [row(schemas.FACT_PRICES, fact_id=i, volume=i, **dict(zip(keys, stored))) for i, (stored, _) in facts.items()]
    tables["fact_prices"] = spark.createDataFrame(rows * 2, schemas.FACT_PRICES)
    root = str(tmp_path / "repaired")
    repair.repair_warehouse(tables, root)
    found = repair.read_judged(spark, root).collect()
    assert len(found) == 12
    for fact in found:
        stored, fate = facts[fact.fact_id]
        assert fact.volume == fact.fact_id and fact.kept == (fact.reason is None) == isinstance(fate, tuple)
        assert tuple(fact[key] for key in keys) == (fate if fact.kept else stored)
        assert fact.kept or fact.reason == fate
    kept = {name: spark.read.parquet(f"{root}/{name}") for name in dims}
    assert {name: {r[0] for r in dim.collect()} for name, dim in kept.items()} == {
        "dim_coin": {2, 3, 9}, "dim_date": {2}, "dim_time": {1, 2}, "dim_market": {1, 6}}
    kept["fact_prices"] = spark.read.parquet(f"{root}/fact_prices/kept=true").select(*[f.name for f in schemas.FACT_PRICES.fields])
    again = str(tmp_path / "again")
    repair.repair_warehouse(kept, again)
    assert repair.read_judged(spark, again).drop("kept", "reason").exceptAll(kept["fact_prices"]).count() == 0
    assert {name: spark.read.parquet(f"{again}/{name}").count() for name in dims} == {name: kept[name].count() for name in dims}
