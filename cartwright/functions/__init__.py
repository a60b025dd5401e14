"""Column expressions: trimming, JSON ids, routes, search terms, money, URLs, HTML."""

from cartwright.functions.text import (
    blank_to_null,
    btrim_ws,
    clean_description,
    clean_search_term,
    clean_text,
    currency_exponent,
    decode_entities_text,
    html_decode,
    json_integer,
    json_scalar_text,
    minor_factor,
    parse_json,
    php_intval,
    rfc3986_encode,
    route_method,
    route_path,
    sha256_hex,
    strip_tags,
    to_minor_units,
    variant_at,
    variant_type,
)

__all__ = [
    "blank_to_null", "btrim_ws", "clean_description", "clean_search_term", "clean_text",
    "currency_exponent", "decode_entities_text", "html_decode", "json_integer",
    "json_scalar_text", "minor_factor", "parse_json", "php_intval", "rfc3986_encode",
    "route_method", "route_path", "sha256_hex", "strip_tags", "to_minor_units",
    "variant_at", "variant_type",
]
