"""Builds small order tables for tests; every row made with it is made up."""

import datetime as dt

from orderlens.schemas import RAW_SCHEMAS


def frame(spark, table, rows):
    """A raw table from dicts; missing columns are NULL."""
    names = RAW_SCHEMAS[table].fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMAS[table])


def write_tables(spark, folder, **tables):
    """All raw tables in ``folder``; those not given are empty."""
    for table in RAW_SCHEMAS:
        frame(spark, table, tables.get(table, [])).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def day(text):
    return dt.datetime.fromisoformat(text)


def order(order_id, bought, status="delivered", **more):
    """An order row whose customer row is ``c`` and its id; see :func:`buyer`."""
    return {"order_id": order_id, "customer_id": f"c{order_id}", "order_status": status, "order_purchase_timestamp": day(bought)} | more


def buyer(order_id, person, state="SP"):
    return {"customer_id": f"c{order_id}", "customer_unique_id": person, "customer_state": state}
