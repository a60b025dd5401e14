"""Guarded merge of partial setting updates into current settings.

Updates come from two sources.  A ``form`` is what the merchant posted: each
value must be one that the form offers, and an unticked box is absent.  A
``service`` update holds fields of a service response, where an empty field
means nothing.  A value that is absent, empty or refused keeps the old one.
Updates apply in the order of their ``seq``, so the last accepted value wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwright.operators.shops import SECRET_KEYS

_PADDING = " \t\n\r\0\x0b"

# Values that the form offers.
FORM_CHOICES = {
    "design_look": ("roomy", "compact", "images", "text"),
    "design_scheme": ("light", "dark", "auto"),
    "design_corners": ("rounded", "soft", "square"),
    "design_width": ("auto", "wide", "match"),
    "design_filters": ("auto", "top", "off"),
}
FORM_BOXES = ("results_takeover", "show_badge")
SERVICE_FIELDS = ("scoped_search_key", "collection", "engine_host", "search_public_id", "widget_loader_url", "widget_bundle_url",
                  "events_url", "events_token")
SERVICE_KEY = "scoped_search_key"  # a response without it says nothing about the search
EVENT_FIELDS = ("events_url", "events_token")  # of no use without each other


def _colour(value: Column) -> Column:
    """A hex colour with three or six digits as ``#`` and lower case; '' clears it; null for anything else."""
    digits = F.regexp_replace(value, "^#", "")
    return F.when(value == "", value).when(digits.rlike(r"^([0-9A-Fa-f]{3}|[0-9A-Fa-f]{6})\z"), F.concat(F.lit("#"), F.lower(digits)))


def _address(value: Column) -> Column:
    """An https address without slashes at its end; null for anything else, as signed requests go there."""
    return F.when(value.rlike(r"(?i)^https://[a-z0-9.-]+(:[0-9]+)?(/[^\n]*)?\z"), F.rtrim(value, F.lit("/")))


def check_patches(current: DataFrame, patches: DataFrame) -> DataFrame:
    """Every received field with the value to store (``accepted``), or why it is refused (``reason``).

    ``current`` is (shop_id, key, value); ``patches`` is (shop_id, seq,
    source, field, value).  Each form has a row for each of its boxes, posted
    or not.  Both columns are null where an empty value says nothing.
    """
    forms = patches.where("source = 'form'").groupBy("shop_id", "seq").agg(
        *[F.max(F.when(F.col("field") == box, F.col("value"))).alias(box) for box in FORM_BOXES])
    ticked = [F.struct(F.lit(box).alias("field"), F.when(F.coalesce(box, F.lit("")).isin("", "0"), "0").otherwise("1").alias("accepted")) for box in FORM_BOXES]
    boxes = forms.select("shop_id", "seq", F.inline(F.array(*ticked))).withColumn("reason", F.lit(None).cast("string"))

    # A shop is connected while it holds a key id and a secret.
    connected = (current.where(F.col("key").isin("SYNC_KEY_ID", "SYNC_SECRET") & (F.col("value") != ""))
                 .groupBy("shop_id").agg((F.countDistinct("key") == 2).alias("connected")))
    update = Window.partitionBy("shop_id", "seq", "source")
    field, given = F.col("field"), F.col("value") != ""

    def present(name: str) -> Column:
        return F.coalesce(F.bool_or((field == name) & given).over(update), F.lit(False))

    rows = (patches.where(~((F.col("source") == "form") & field.isin(*FORM_BOXES))).join(connected, "shop_id", "left")
            .withColumns({"keyed": present(SERVICE_KEY), "paired": present(EVENT_FIELDS[0]) & present(EVENT_FIELDS[1])}))
    posted = F.btrim("value", F.lit(_PADDING))
    of_form, of_service = F.col("source") == "form", F.col("source") == "service"
    accepted = F.when(of_form & (field == "design_accent"), _colour(posted)).when(of_form & (field == "api_url"), _address(posted))
    for name, offered in FORM_CHOICES.items():
        accepted = accepted.when(of_form & (field == name), F.when(posted.isin(*offered), posted))
    accepted = accepted.when(of_service, F.when(given, F.col("value")))
    known = (of_form & field.isin("design_accent", "api_url", *FORM_CHOICES)) | (of_service & field.isin(*SERVICE_FIELDS))
    says_nothing = (of_form & (field == "api_url") & (posted == "")) | (of_service & ~given & ~field.isin(*EVENT_FIELDS))
    reason = (F.when(~known, "unknown_field")
              .when(of_service & ~F.col("keyed"), "no_search_key")
              .when(says_nothing, None)
              .when(of_form & (field == "api_url") & F.coalesce("connected", F.lit(False)), "connected")
              .when(of_service & field.isin(*EVENT_FIELDS) & ~F.col("paired"), "pair_incomplete")
              .when(accepted.isNull(), "invalid_value"))
    checked = rows.select("shop_id", "seq", "field", accepted.alias("accepted"), reason.alias("reason"))
    return checked.withColumn("accepted", F.when(F.col("reason").isNull(), F.col("accepted"))).unionByName(boxes)


def guarded_patch_merge(current: DataFrame, patches: DataFrame) -> DataFrame:
    """Current settings with all received updates folded in.

    Returns (shop_id, key, value, patched, refused, last_refusal): whether a
    received value replaced the old one, how many were refused, and why the
    last one was.  Credentials are merged like other keys but left out of
    the result.
    """
    checked = check_patches(current, patches).withColumn("key", F.upper("field"))
    last = F.max(F.when(F.col("accepted").isNotNull(), F.struct("seq", "accepted")))["accepted"]
    posted = checked.groupBy("shop_id", "key").agg(
        last.alias("new"), F.count("reason").alias("refused"),
        F.max(F.when(F.col("reason").isNotNull(), F.struct("seq", "reason")))["reason"].alias("last_refusal"))
    merged = current.select("shop_id", "key", F.col("value").alias("old")).join(posted, ["shop_id", "key"], "full_outer")
    return merged.where(~F.col("key").isin(*SECRET_KEYS)).select(
        "shop_id", "key", F.coalesce("new", "old").alias("value"), F.col("new").isNotNull().alias("patched"),
        F.coalesce("refused", F.lit(0)).alias("refused"), "last_refusal")
