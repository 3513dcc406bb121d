"""Small made-up raw exports for rule tests."""

from ordermart.plans.build import Build
from ordermart.schemas import RAW_COLUMNS
from ordermart.sources.raw import RawTables


def raw_frames(spark, rows: dict) -> dict:
    """DataFrames of text columns for each raw table; tables not given are empty."""
    out = {}
    for name, cols in RAW_COLUMNS.items():
        data = [tuple(r.get(c) for c in cols) if isinstance(r, dict) else r for r in rows.get(name, [])]
        out[name] = spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols))
    return out


def build_from(spark, rows: dict) -> Build:
    return Build(spark, RawTables.from_frames(spark, raw_frames(spark, rows)))


def order(
    oid, cid="c1", purchase="2020-01-05 10:00:00", delivered=None, estimated="2020-01-20 00:00:00", status="delivered"
):
    return {
        "order_id": oid,
        "customer_id": cid,
        "order_status": status,
        "order_purchase_timestamp": purchase,
        "order_approved_at": None,
        "order_delivered_carrier_date": None,
        "order_delivered_customer_date": delivered,
        "order_estimated_delivery_date": estimated,
    }


def line(oid, pid="p1", sid="s1", price="10.00", freight="1.00", item="1"):
    return {
        "order_id": oid,
        "order_item_id": item,
        "product_id": pid,
        "seller_id": sid,
        "shipping_limit_date": None,
        "price": price,
        "freight_value": freight,
    }


def payment(oid, value, seq="1", kind="credit_card"):
    return {
        "order_id": oid,
        "payment_sequential": seq,
        "payment_type": kind,
        "payment_installments": "1",
        "payment_value": value,
    }


def customer(cid, uid, state="SP", zip_code="01046", city="sao paulo"):
    return {
        "customer_id": cid,
        "customer_unique_id": uid,
        "customer_zip_code_prefix": zip_code,
        "customer_city": city,
        "customer_state": state,
    }


def product(pid, category="cama"):
    return {"product_id": pid, "product_category_name": category}


def seller(sid):
    return {"seller_id": sid, "seller_zip_code_prefix": "02000", "seller_city": "santos", "seller_state": "SP"}
