"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from tributary.functions.parsing import (
    parse_amount,
    parse_date,
    parse_integer_text,
    parse_iso_date,
    decode_sex,
    seniority,
)

__all__ = ["parse_amount", "parse_date", "parse_integer_text", "parse_iso_date", "decode_sex", "seniority"]
