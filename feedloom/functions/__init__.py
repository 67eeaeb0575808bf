"""Column expressions built from Spark's native functions."""

from feedloom.functions.email import email_domain, email_host, email_is_well_formed
from feedloom.functions.fernet import fernet_decrypt, fernet_encrypt, fernet_token_length
from feedloom.functions.text import code_points, has_email_address, has_phone_number
from feedloom.functions.times import feed_time, utc_date, utc_month

__all__ = [
    "code_points",
    "email_domain",
    "email_host",
    "email_is_well_formed",
    "feed_time",
    "fernet_decrypt",
    "fernet_encrypt",
    "fernet_token_length",
    "has_email_address",
    "has_phone_number",
    "utc_date",
    "utc_month",
]
