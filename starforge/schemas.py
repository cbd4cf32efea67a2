"""Declared schemas and keys of the source extracts and the star tables.

Schemas are data: the readers, auditors and star builders take them as
arguments, so the same code conforms and audits tables other than these.
Keys are 64-bit because entity keys overflow 32 bits at large scale;
money is decimal(10,2), discount and tax decimal(5,2), dates are dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(5, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SRC_SUPPLIER = _struct(
    ("s_suppkey", T.LongType()), ("s_name", T.StringType()), ("s_address", T.StringType()),
    ("s_nationkey", T.IntegerType()), ("s_phone", T.StringType()), ("s_acctbal", MONEY),
    ("s_comment", T.StringType()),
)
SRC_CUSTOMER = _struct(
    ("c_custkey", T.LongType()), ("c_name", T.StringType()), ("c_address", T.StringType()),
    ("c_nationkey", T.IntegerType()), ("c_phone", T.StringType()), ("c_acctbal", MONEY),
    ("c_mktsegment", T.StringType()), ("c_comment", T.StringType()),
)
SRC_PART = _struct(
    ("p_partkey", T.LongType()), ("p_name", T.StringType()), ("p_mfgr", T.StringType()),
    ("p_brand", T.StringType()), ("p_type", T.StringType()), ("p_size", T.IntegerType()),
    ("p_container", T.StringType()), ("p_retailprice", MONEY), ("p_comment", T.StringType()),
)
SRC_PARTSUPP = _struct(
    ("ps_partkey", T.LongType()), ("ps_suppkey", T.LongType()), ("ps_availqty", T.IntegerType()),
    ("ps_supplycost", MONEY), ("ps_comment", T.StringType()),
)
SRC_ORDERS = _struct(
    ("o_orderkey", T.LongType()), ("o_custkey", T.LongType()), ("o_orderstatus", T.StringType()),
    ("o_totalprice", MONEY), ("o_orderdate", T.DateType()), ("o_orderpriority", T.StringType()),
    ("o_clerk", T.StringType()), ("o_shippriority", T.IntegerType()), ("o_comment", T.StringType()),
)
SRC_LINEITEM = _struct(
    ("l_orderkey", T.LongType()), ("l_partkey", T.LongType()), ("l_suppkey", T.LongType()),
    ("l_linenumber", T.IntegerType()), ("l_quantity", MONEY), ("l_extendedprice", MONEY),
    ("l_discount", RATE), ("l_tax", RATE), ("l_returnflag", T.StringType()),
    ("l_linestatus", T.StringType()), ("l_shipdate", T.DateType()), ("l_commitdate", T.DateType()),
    ("l_receiptdate", T.DateType()), ("l_shipinstruct", T.StringType()),
    ("l_shipmode", T.StringType()), ("l_comment", T.StringType()), ("batch_id", T.LongType()),
    ("loaded_at", T.TimestampType()),
)
NATION = _struct(("n_nationkey", T.IntegerType()), ("n_name", T.StringType()),
                 ("n_regionkey", T.IntegerType()))
REGION = _struct(("r_regionkey", T.IntegerType()), ("r_name", T.StringType()))
LANDING_JSON = _struct(
    ("folder", T.StringType()), ("file_name", T.StringType()), ("line_no", T.IntegerType()),
    ("line", T.StringType()), ("landed_at", T.TimestampType()),
)

# Source extract name -> declared schema.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "src_supplier": SRC_SUPPLIER,
    "src_customer": SRC_CUSTOMER,
    "src_part": SRC_PART,
    "src_partsupp": SRC_PARTSUPP,
    "src_orders": SRC_ORDERS,
    "src_lineitem": SRC_LINEITEM,
    "nation": NATION,
    "region": REGION,
    "landing_json": LANDING_JSON,
}

# Declared primary key of each source extract.
SOURCE_KEYS: dict[str, tuple[str, ...]] = {
    "src_supplier": ("s_suppkey",),
    "src_customer": ("c_custkey",),
    "src_part": ("p_partkey",),
    "src_partsupp": ("ps_partkey", "ps_suppkey"),
    "src_orders": ("o_orderkey",),
    "src_lineitem": ("l_orderkey", "l_linenumber"),
}

# The six extracts of the order-management database, in load order.
EXTRACTS = ("src_supplier", "src_customer", "src_part", "src_partsupp", "src_orders", "src_lineitem")

DIM_SUPPLIER = _struct(
    ("supplier_key", T.LongType()), ("s_name", T.StringType()), ("s_address", T.StringType()),
    ("s_phone", T.StringType()), ("s_acctbal", MONEY), ("n_name", T.StringType()),
    ("n_regionkey", T.IntegerType()),
)
DIM_CUSTOMER = _struct(
    ("customer_key", T.LongType()), ("c_name", T.StringType()), ("c_address", T.StringType()),
    ("c_phone", T.StringType()), ("c_acctbal", MONEY), ("c_mktsegment", T.StringType()),
    ("n_name", T.StringType()),
)
DIM_PART = _struct(
    ("part_key", T.LongType()), ("p_name", T.StringType()), ("p_mfgr", T.StringType()),
    ("p_brand", T.StringType()), ("p_type", T.StringType()), ("p_size", T.IntegerType()),
    ("p_container", T.StringType()), ("p_retailprice", MONEY),
)
DIM_NATION = _struct(("nation_key", T.IntegerType()), ("n_name", T.StringType()),
                     ("n_regionkey", T.IntegerType()), ("r_name", T.StringType()))
DIM_DATE = _struct(
    ("date_key", T.IntegerType()), ("full_date", T.DateType()), ("year", T.IntegerType()),
    ("month", T.IntegerType()), ("day", T.IntegerType()), ("quarter", T.IntegerType()),
)
FACT_LINEITEM = _struct(
    ("lineitem_id", T.LongType()), ("l_linenumber", T.IntegerType()),
    ("supplier_key", T.LongType()), ("customer_key", T.LongType()), ("ship_date", T.DateType()),
    ("l_quantity", MONEY), ("l_extendedprice", MONEY), ("l_discount", RATE), ("l_tax", RATE),
    ("l_returnflag", T.StringType()), ("l_linestatus", T.StringType()),
)

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_supplier": DIM_SUPPLIER,
    "dim_customer": DIM_CUSTOMER,
    "dim_part": DIM_PART,
    "dim_nation": DIM_NATION,
    "dim_date": DIM_DATE,
    "fact_lineitem": FACT_LINEITEM,
}
STAR_KEYS: dict[str, tuple[str, ...]] = {
    "dim_supplier": ("supplier_key",),
    "dim_customer": ("customer_key",),
    "dim_part": ("part_key",),
    "dim_nation": ("nation_key",),
    "dim_date": ("date_key",),
    "fact_lineitem": ("lineitem_id", "l_linenumber"),
}


def conform(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Select, rename and type the columns of ``df`` to match ``schema``.

    ``renames`` maps a target column to its source column. Columns missing
    from ``df`` become typed nulls, so later files lacking a field still
    conform. The cast is a no-op that Catalyst removes when types already
    match, so conforming costs nothing on well-typed input.
    """
    renames = renames or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        src = renames.get(field.name, field.name)
        if src in present:
            cols.append(F.col(src).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, for readers that take one."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
