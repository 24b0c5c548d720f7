"""Column expressions shared by batch and streaming jobs."""

from logfold.functions.netaddr import ipv4_fold, ipv4_number, is_valid_ipv4
from logfold.functions.text import (decode_utf8, field, is_digits, is_integer_text,
                                    split_fields, strip_cr, tokens)
from logfold.functions.timefmt import (hour_start, packed_date, packed_epoch_seconds,
                                       packed_timestamp)

__all__ = [
    "decode_utf8", "field", "hour_start", "ipv4_fold", "ipv4_number",
    "is_digits", "is_integer_text", "is_valid_ipv4", "packed_date", "packed_epoch_seconds",
    "packed_timestamp", "split_fields", "strip_cr", "tokens",
]
