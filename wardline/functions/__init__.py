"""Column expressions shared by the cleaning, scorecard and check jobs."""

from wardline.functions.columns import (
    DIGITS, PLAIN_DECIMAL, SIGNED_INTEGER, blank_to_null, digits_to_int,
    facility_key, half_up_mean, pad_digits, parse_period_date, percent_text,
    plain_decimal, plain_number, sentinel_flag, signed_int, utc_date, yes_no_flag,
)
from wardline.functions.naming import snake_case, snake_case_columns
