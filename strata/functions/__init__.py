"""Column expressions shared by the plans.  All of them stay inside the JVM."""

from strata.functions.csvtext import csv_fields, csv_field_count
from strata.functions.numbers import integer_text, whole_number
from strata.functions.timeparts import utc_date, utc_second
from strata.functions.urls import url_id, url_id_number

__all__ = [
    "csv_fields",
    "csv_field_count",
    "integer_text",
    "whole_number",
    "utc_date",
    "utc_second",
    "url_id",
    "url_id_number",
]
