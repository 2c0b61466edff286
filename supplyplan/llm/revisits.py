"""Completing web captures that say "not modified".

A crawler that asks again for a page may get only a note that it is unchanged.
The page is then in the latest earlier full response for the same URL, provided
that both name the same version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplyplan.llm.storage import stored

#: Header fields that describe the stored body or one connection, so a
#: "not modified" answer must not change them.
FIXED_FIELDS = ["connection", "content-encoding", "content-length", "content-range", "content-type",
                "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer",
                "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """One form for URLs that name the same page.

    Scheme, default port, fragment, trailing slashes and the letter case of the
    host do not count, nor does the order of query parameters.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def fields(headers: Column) -> Column:
    """Header fields by small-letter name; of names that differ only in case the first stays."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    first = F.filter(entries, lambda e, i: F.array_position(F.transform(entries, lambda x: x["key"]), e["key"]) == i + 1)
    return F.coalesce(F.map_from_entries(first), F.create_map().cast("map<string,string>"))


def merged_fields(old: Column, new: Column) -> Column:
    """The stored response's fields, brought up to date by those that may change."""
    allowed = F.map_filter(new, lambda k, _: ~k.isin(FIXED_FIELDS))
    return F.map_concat(F.map_filter(old, lambda k, _: ~F.map_contains_key(allowed, k)), allowed)


def _same_version(old: Column, new: Column) -> Column:
    """Whether validators agree: the entity tags if both have one, else the dates; null if they share none."""
    def tag(h: Column) -> Column:
        return F.regexp_replace(h["etag"], r"^W/", "")
    return F.coalesce(tag(old) == tag(new), old["last-modified"] == new["last-modified"])


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Find the full response behind each revisit.

    ``records`` has record_id, url, captured_at, revisit (boolean), headers
    (map) and body. Every revisit gives a row: record_id, url, captured_at,
    ``response_id`` (the latest full response before it; equal times go by
    record_id), ``outcome``, ``headers`` and ``body``. The outcome is
    ``resolved``, ``changed`` (validators differ), ``unverified`` (there are
    none to compare) or ``missing`` (no earlier response, or no url or time).
    Only resolved revisits get the response's body and merged headers; others
    keep their own headers. A null ``revisit`` means a full response.

    Rows that share a record_id are copies of one record: each revisit among them
    gets its row, and one of the responses stands for all.

    A URL that is captured very often is split by day, so its captures need not
    meet in one task.
    """
    revisit = F.coalesce("revisit", F.lit(False))
    place = F.struct("captured_at", "record_id")
    log = stored(records.select("record_id", "captured_at", canonical_url(F.col("url")).alias("page"),
                                F.to_date("captured_at").alias("day"), revisit.alias("revisit"),
                                F.when(~revisit & F.col("captured_at").isNotNull(), place).alias("full")), "captures")
    known = log.where("page is not null and day is not null")
    days = known.groupBy("page", "day").agg(F.max("full").alias("last")).select(
        "page", "day", F.max("last").over(Window.partitionBy("page").orderBy("day").rowsBetween(
            Window.unboundedPreceding, -1)).alias("before"))
    same_day = Window.partitionBy("page", "day").orderBy("captured_at", "record_id").rowsBetween(
        Window.unboundedPreceding, -1)
    found = stored(known.withColumn("today", F.max("full").over(same_day)).where("revisit")
                   .join(days, ["page", "day"])
                   .select("record_id", F.coalesce("today", "before")["record_id"].alias("response_id"))
                   .where("response_id is not null").dropDuplicates(["record_id"]), "found")
    own = fields(F.col("headers"))
    # Copies are few, so only they are grouped; the join can then split a response with very many revisits.
    repeated = stored(log.where("not revisit").groupBy("record_id").count().where("count > 1").select("record_id"), "repeated")
    full = records.where(~revisit)
    responses = full.join(repeated, "record_id", "left_anti").unionByName(
        full.join(repeated, "record_id", "left_semi").dropDuplicates(["record_id"])).select(
        F.col("record_id").alias("response_id"), own.alias("old"), F.col("body").alias("old_body"))
    asked = records.where(revisit).select("record_id", "url", "captured_at", own.alias("new"))
    same = _same_version(F.col("old"), F.col("new"))
    outcome = (F.when(F.col("old").isNull(), "missing").when(same.isNull(), "unverified")
               .when(same, "resolved").otherwise("changed"))
    resolved = F.col("outcome") == "resolved"
    return (asked.join(found, "record_id", "left").join(responses, "response_id", "left")
            .withColumn("outcome", outcome)
            .select("record_id", "url", "captured_at", "response_id", "outcome",
                    F.when(resolved, merged_fields(F.col("old"), F.col("new"))).otherwise(F.col("new")).alias("headers"),
                    F.when(resolved, F.col("old_body")).alias("body")))
