"""Precompute one JSON document per provider, so a dashboard can load without running a query.

A document has one field per report: an object for the three single-row reports and a list for the
others. It is written as text with one line per list entry, so no row or task has to hold an entire
list::

    {"idProveedor":3,"provider_dashboard":{...},...,"provider_service_list":[
     {"idProveedor":3,"report":"provider_service_list","place":1,"id":7,...}
    ,{"idProveedor":3,"report":"provider_service_list","place":2,"id":9,...}
    ],"provider_bookings_by_service":[
    ...
    ]}

Concatenating the files in filename order yields the documents in provider id order. A document can
span files. Each entry includes its provider, report and position, so the files can also be read in
parallel.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    from_json,
    inline,
    lit,
    posexplode,
    regexp_replace,
    struct,
    substr,
    to_json,
    when,
)

from tourmart.operators.ranking import count_desc_order, with_row_number
from tourmart.operators.reshape import union_with_label
from tourmart.plans.reports.provider import RANKINGS
from tourmart.sources.scratch import materialize

_ONE_ROW_REPORTS = (
    "provider_dashboard",
    "provider_service_count",
    "provider_booking_count",
)

# Maps each list report to the summary column that holds its length.
_LIST_REPORTS = {
    "provider_service_list": "listed_services",
    "provider_bookings_by_service": "service_names",
    "provider_bookings_by_status": "states",
    "provider_bookings_by_gender": "genders",
    "provider_bookings_by_nationality": "countries",
    "provider_bookings_by_marital_status": "marital_statuses",
}

_SUMMARY_SCHEMA = """
    idProveedor bigint, report string, place bigint, serviceName string,
    provider_dashboard struct<nombre_empresa:string>,
    provider_booking_count struct<total_reservas:bigint>
"""


def assemble_documents(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Serialize the nine provider reports into a single column of sorted document lines."""
    lines = materialize(
        _delimiter_lines(reports).unionByName(_entry_lines(reports)), "document-lines"
    )
    return lines.orderBy("idProveedor", "list", "place").select("value")


def summarize_documents(lines: DataFrame) -> DataFrame:
    """Return each document's company name, booking count, list lengths and top service."""
    line = col("value")
    json_object = when(line.startswith("{"), concat(line, lit("]}"))).otherwise(
        substr(line, lit(2))
    )
    parsed = lines.filter(~line.startswith("]")).select(
        inline(array(from_json(json_object, _SUMMARY_SCHEMA, {"mode": "FAILFAST"})))
    )
    service_count, *lengths = (
        count_if(col("report") == name).alias(n) for name, n in _LIST_REPORTS.items()
    )
    is_top = (col("report") == "provider_bookings_by_service") & (col("place") == 1)
    return parsed.groupBy("idProveedor").agg(
        F.max("provider_dashboard.nombre_empresa").alias("nombre_empresa"),
        service_count,
        F.max("provider_booking_count.total_reservas").alias("total_reservas"),
        *lengths,
        F.max(when(is_top, col("serviceName"))).alias("top_service"),
    )


def _report_struct(reports: Mapping[str, DataFrame], name: str) -> Column:
    return struct(*reports[name].drop("idProveedor").columns).alias(name)


def _to_json(*fields: str) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _delimiter_lines(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Build the lines that open each list in a document, and the line that closes the document."""
    parts = (
        reports[name].select("idProveedor", _report_struct(reports, name))
        for name in _ONE_ROW_REPORTS
    )
    headers = reduce(lambda left, right: left.join(right, "idProveedor", "left"), parts)
    first, *rest = _LIST_REPORTS
    opening = regexp_replace(_to_json(*headers.columns), r"\}\z", f',"{first}":[')
    lines = array(opening, *(lit(f'],"{name}":[') for name in rest), lit("]}"))
    position = lit(0).cast("bigint").alias("place")
    return headers.select(
        "idProveedor", position, posexplode(lines).alias("list", "value")
    )


def _entry_lines(reports: Mapping[str, DataFrame]) -> DataFrame:
    def select_entries(name: str) -> DataFrame:
        ranking = zip(RANKINGS.get(name, ()), ("count", "label"))
        sort_cols = (col(column).alias(alias) for column, alias in ranking)
        return reports[name].select(
            "idProveedor", _report_struct(reports, name), *sort_cols
        )

    order = [*count_desc_order("count", "label"), *map(col, _LIST_REPORTS)]
    entries = union_with_label(
        {name: select_entries(name) for name in _LIST_REPORTS}, "report"
    )
    key_cols = "idProveedor", "report", "place"
    entry = coalesce(
        *(
            when(col("report") == n, _to_json(*key_cols, f"{n}.*"))
            for n in _LIST_REPORTS
        )
    )
    return with_row_number(entries, key_cols[:2], order).select(
        "idProveedor",
        "place",
        (array_position(lit(list(_LIST_REPORTS)), col("report")) - 1).alias("list"),
        concat(when(col("place") == 1, " ").otherwise(","), entry).alias("value"),
    )
