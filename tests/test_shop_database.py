"""The shop database: dumped rows join the stored ones, and the view follows its table."""

from __future__ import annotations

from martwright import jobs, schemas
from martwright.sources import dumps
from martwright.workspace import read_table


def test_tables_hold_stored_and_new_dumped_rows_after_each_run(spark, odd_dir):
    for _ in range(2):
        got = {(r.object_name, r.object_type): r.row_count for r in jobs.build_shop_database(spark, odd_dir).collect()}
    expected = {(name, "table"): read_table(spark, odd_dir, f"shop_{name}").count() for name in ("users", "orders")}
    for table in (schemas.PRODUCTS, schemas.REVIEWS):
        known = {r.id for r in read_table(spark, odd_dir, f"shop_{table.name}").select("id").collect()}
        loaded = {r.id for r in dumps.load_dump(read_table(spark, odd_dir, "dump_lines"), table).rows.select("id").collect()}
        expected[table.name, "table"] = len(known | loaded)
    expected["users_born_after_1997", "view"] = jobs.users_born_after(spark, odd_dir).count()
    assert got == expected

    young = read_table(spark, odd_dir, "shop_users").where("birth_date > '1998'").limit(1)
    young.write.insertInto("users")
    assert spark.newSession().table("users_born_after_1997").count() == expected["users_born_after_1997", "view"] + 1
