"""The booking data model: column layouts, keys, required columns and text limits.

Everything here is data. Generic operators take column names; these specs tell them which columns
of which table to use, so a schema change is a change of one list, not of the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 23 columns of a rental line in file order: our column name, the header name used in
# delivered text files, and the Spark type.
RENTAL_LINE_COLUMNS: list[tuple[str, str, T.DataType]] = [
    ("book_code", "bookCode", T.LongType()),
    ("book_date", "bookDt", T.DateType()),
    ("pay_code", "payCode", T.LongType()),
    ("pay_method", "payMethod", T.StringType()),
    ("cust_code", "custCode", T.LongType()),
    ("cust_name", "custName", T.StringType()),
    ("cust_surname", "custSurname", T.StringType()),
    ("cust_phone", "custPhone", T.StringType()),
    ("staff_no", "staffNo", T.LongType()),
    ("staff_name", "staffName", T.StringType()),
    ("staff_surname", "staffSurname", T.StringType()),
    ("total_cost", "totalCost", T.DecimalType(19, 2)),
    ("camp_code", "campCode", T.StringType()),
    ("camp_name", "campName", T.StringType()),
    ("num_of_emp", "numOfEmp", T.IntegerType()),
    ("emp_no", "empNo", T.LongType()),
    ("cat_code", "catCode", T.StringType()),
    ("area_m2", "areaM2", T.IntegerType()),
    ("unit_cost", "unitCost", T.DecimalType(4, 2)),
    ("start_date", "startDt", T.DateType()),
    ("end_date", "endDt", T.DateType()),
    ("no_pers", "noPers", T.IntegerType()),
    ("cost_per_rental", "costPerRental", T.DecimalType(19, 2)),
]

RENTAL_LINE_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, _, dtype in RENTAL_LINE_COLUMNS]
)
RENTAL_LINE_NAMES = [name for name, _, _ in RENTAL_LINE_COLUMNS]

# Declared character limits of the text columns of a rental line.
TEXT_LIMITS: dict[str, int] = {
    "pay_method": 2,
    "cust_name": 30,
    "cust_surname": 30,
    "cust_phone": 20,
    "staff_name": 30,
    "staff_surname": 30,
    "camp_code": 3,
    "camp_name": 50,
    "cat_code": 1,
}

# Declared numeric bounds: the largest absolute value a column may hold.
NUMERIC_LIMITS: dict[str, str] = {
    "unit_cost": "99.99",
    "total_cost": "99999999999999999.99",
    "cost_per_rental": "99999999999999999.99",
}


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``columns`` of a child table to the same-named key of ``parent``."""

    columns: tuple[str, ...]
    parent: str


@dataclass(frozen=True)
class TableSpec:
    """Constraints of one stored table."""

    name: str
    columns: tuple[str, ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    text_limits: dict[str, int] = field(default_factory=dict)

    @property
    def not_null(self) -> tuple[str, ...]:
        """Key columns first, then the other required columns, without repeats."""
        return tuple(dict.fromkeys(self.key + self.required))


def _limits(*names: str) -> dict[str, int]:
    return {n: TEXT_LIMITS[n] for n in names if n in TEXT_LIMITS}


# The eight operational tables, parents before children.
OPERATIONAL_TABLES: list[TableSpec] = [
    TableSpec(
        "campsite",
        ("camp_code", "camp_name", "num_of_emp"),
        key=("camp_code",),
        required=("camp_name", "num_of_emp"),
        text_limits=_limits("camp_code", "camp_name"),
    ),
    TableSpec(
        "spot_category",
        ("cat_code", "area_m2", "unit_cost"),
        key=("cat_code",),
        required=("area_m2", "unit_cost"),
        text_limits=_limits("cat_code"),
    ),
    TableSpec(
        "spot",
        ("camp_code", "emp_no", "cat_code"),
        key=("camp_code", "emp_no"),
        foreign_keys=(
            ForeignKey(("camp_code",), "campsite"),
            ForeignKey(("cat_code",), "spot_category"),
        ),
        text_limits=_limits("camp_code", "cat_code"),
    ),
    TableSpec(
        "customer",
        ("cust_code", "cust_name", "cust_surname", "cust_phone"),
        key=("cust_code",),
        required=("cust_name", "cust_surname", "cust_phone"),
        text_limits=_limits("cust_name", "cust_surname", "cust_phone"),
    ),
    TableSpec(
        "employee",
        ("staff_no", "staff_name", "staff_surname"),
        key=("staff_no",),
        required=("staff_name", "staff_surname"),
        text_limits=_limits("staff_name", "staff_surname"),
    ),
    TableSpec(
        "payment_method",
        ("pay_code", "pay_method"),
        key=("pay_code",),
        required=("pay_method",),
        text_limits=_limits("pay_method"),
    ),
    TableSpec(
        "reservation",
        ("book_code", "book_date", "cust_code", "staff_no", "pay_code"),
        key=("book_code",),
        required=("book_date",),
        foreign_keys=(
            ForeignKey(("cust_code",), "customer"),
            ForeignKey(("staff_no",), "employee"),
            ForeignKey(("pay_code",), "payment_method"),
        ),
    ),
    TableSpec(
        "reservation_detail",
        ("book_code", "camp_code", "emp_no", "start_date", "end_date", "no_pers"),
        key=("book_code", "camp_code", "emp_no"),
        required=("start_date", "end_date", "no_pers"),
        foreign_keys=(
            ForeignKey(("book_code",), "reservation"),
            ForeignKey(("camp_code", "emp_no"), "spot"),
        ),
        text_limits=_limits("camp_code"),
    ),
]

OPERATIONAL_SPECS: dict[str, TableSpec] = {s.name: s for s in OPERATIONAL_TABLES}

# The star schema: four dimensions and one fact.
WAREHOUSE_TABLES: list[TableSpec] = [
    TableSpec(
        "dim_time",
        ("time_id", "full_date", "year", "month", "day", "quarter"),
        key=("time_id",),
        required=("full_date", "year", "month", "day", "quarter"),
    ),
    TableSpec(
        "dim_customer",
        ("cust_code", "cust_name", "cust_surname", "cust_phone"),
        key=("cust_code",),
        required=("cust_name", "cust_surname", "cust_phone"),
    ),
    TableSpec(
        "dim_campsite",
        ("camp_code", "camp_name", "num_of_emp"),
        key=("camp_code",),
        required=("camp_name", "num_of_emp"),
    ),
    TableSpec(
        "dim_spot_category",
        ("cat_code", "area_m2", "unit_cost"),
        key=("cat_code",),
        required=("area_m2", "unit_cost"),
    ),
    TableSpec(
        "fact_reservation",
        (
            "time_id",
            "cust_code",
            "camp_code",
            "cat_code",
            "total_reservations",
            "total_revenue",
            "total_persons",
        ),
        key=("time_id", "cust_code", "camp_code", "cat_code"),
        foreign_keys=(
            ForeignKey(("time_id",), "dim_time"),
            ForeignKey(("cust_code",), "dim_customer"),
            ForeignKey(("camp_code",), "dim_campsite"),
            ForeignKey(("cat_code",), "dim_spot_category"),
        ),
    ),
]

WAREHOUSE_SPECS: dict[str, TableSpec] = {s.name: s for s in WAREHOUSE_TABLES}

# Tables of the live booking database dump, as stored.
LIVE_TABLES = (
    "campsite",
    "spot_category",
    "spot",
    "employee",
    "payment_method",
    "camp_customer",
    "reservation",
    "reservation_detail",
)
