"""Partner matching, de-duplication and repair, and the subscription import.

Everything is set-based: sign-ups are matched to partners by joins on
normalized keys, new ids are numbered with a range-partitioned global rank
above the current maximum, and duplicate groups are the connected sets of
partners that share a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwise import config as C
from orderwise.functions.columns import code, money
from orderwise.operators.catalogue import current_price
from orderwise.operators.graph import connected_groups
from orderwise.operators.relational import global_rank
from orderwise.session import stored, work_dir
from orderwise.sources.snapshots import Replaced, write_snapshot, write_tables
from orderwise.sources.tables import MONEY, SCHEMAS, tables

# Cut lengths of sign-up text fields (the target columns hold one character less
# than the declared width).
NAME_LEN, STREET_LEN, PLACE_LEN = 39, 59, 19
# Characters removed from tax ids and from phone numbers.
TAX_ID_PUNCTUATION = r"[./\- ]"
PHONE_PUNCTUATION = r"[()\-+ ]"
NO_NUMBER = "S/N"


def tax_key(c) -> "F.Column":
    """Tax id with '.', '/', '-' and blanks removed."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, TAX_ID_PUNCTUATION, "")


def name_key(c) -> "F.Column":
    """Name trimmed, upper-cased and cut to the stored length."""
    return F.substring(F.upper(F.trim(F.col(c) if isinstance(c, str) else c)), 1, NAME_LEN)


def normalize_signups_frame(df: DataFrame) -> DataFrame:
    """Cleaned sign-up text; idempotent (a normalized frame normalizes to itself)."""
    cut = lambda c, n: F.substring(F.upper(F.trim(c)), 1, n)
    number = F.trim("number")
    digits = F.regexp_replace(F.col("phone"), PHONE_PUNCTUATION, "")
    if "area_code" in df.columns:
        digits = F.concat(F.coalesce(F.col("area_code"), F.lit("")), digits)
    long_enough = F.length(digits) >= 10
    return df.select(
        "signup_id",
        name_key("name").alias("name"),
        tax_key("tax_id").alias("tax_id"),
        cut("street", STREET_LEN).alias("street"),
        F.when(number.isNull() | (number == "") | (number == "0"), F.lit(NO_NUMBER)).otherwise(F.upper(number)).alias("number"),
        cut("district", PLACE_LEN).alias("district"),
        cut("city", PLACE_LEN).alias("city"),
        code("state").alias("state"),
        F.when(long_enough, F.substring(digits, 1, 2)).alias("area_code"),
        F.when(long_enough, F.substring(digits, 3, 1 << 20)).otherwise(digits).alias("phone"),
    )


def normalize_signups(spark, source) -> DataFrame:
    """Clean raw sign-up text before partner matching and import."""
    return normalize_signups_frame(tables(spark, source).signup_requests)


def _match(signups: DataFrame, partners: DataFrame) -> DataFrame:
    """``signup_id, match_kind, partner_id, group_id`` for normalized sign-ups
    (``signup_id, name, tax_id``): existing partner by tax id, else by name, else
    NEW with the lowest sign-up id sharing its tax id, else its name."""
    by_tax = partners.select(tax_key("tax_id").alias("tax_id"), "partner_id").filter(
        F.col("tax_id").isNotNull() & (F.col("tax_id") != "")
    ).groupBy("tax_id").agg(F.min("partner_id").alias("_tax_partner"))
    # A name cut at a blank is stored without it, so keys are trimmed on both sides.
    by_name = partners.select(F.trim(name_key("name")).alias("name"), "partner_id").groupBy("name").agg(F.min("partner_id").alias("_name_partner"))
    s = signups.select("signup_id", F.trim("name").alias("name"), "tax_id")
    has_tax = F.col("tax_id").isNotNull() & (F.col("tax_id") != "")
    m = s.join(by_tax, "tax_id", "left").join(by_name, "name", "left")
    m = m.withColumn("_tax_partner", F.when(has_tax, F.col("_tax_partner")))
    kind = F.when(F.col("_tax_partner").isNotNull(), "TAX_ID").when(F.col("_name_partner").isNotNull(), "NAME").otherwise("NEW")
    m = m.withColumn("match_kind", kind)
    new = m.filter(F.col("match_kind") == "NEW")
    tax_groups = new.filter(has_tax).groupBy("tax_id").agg(F.min("signup_id").alias("_tax_first"), F.count(F.lit(1)).alias("_tax_n"))
    name_groups = new.groupBy("name").agg(F.min("signup_id").alias("_name_first"))
    new = new.join(tax_groups, "tax_id", "left").join(name_groups, "name", "left")
    group = F.when(has_tax & (F.col("_tax_n") > 1), F.col("_tax_first")).otherwise(F.col("_name_first"))
    new = new.select("signup_id", group.alias("group_id"))
    out = m.join(new, "signup_id", "left")
    partner = F.coalesce(F.col("_tax_partner"), F.col("_name_partner"), F.col("group_id"))
    return out.select("signup_id", "match_kind", partner.alias("partner_id"), "group_id")


def resolve_partners(spark, source) -> DataFrame:
    """Match each sign-up to a partner by tax id, else by name, or mark it NEW with
    the first sign-up of its batch group as the group mark."""
    t = tables(spark, source)
    return _match(normalize_signups_frame(t.signup_requests), t.partners).select("signup_id", "match_kind", "partner_id")


def _max_id(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.coalesce(F.max(column), F.lit(0)).alias("_max"), F.lit(1).alias("_one"))


def import_subscriptions(spark, source, *, out: str | None = None) -> DataFrame:
    """Import pending sign-ups as partners and one-line subscription orders.

    Rows without a quantity are rejected (written to a rejects table with the
    reason). Matching follows ``resolve_partners``; each NEW group gets one new
    partner numbered above every existing id, created for its lowest sign-up.
    Each imported sign-up becomes an op 574 header and one line of the
    magazine at its latest price. All processed sign-ups are marked not
    pending, and every table is written together as one snapshot under
    ``out``, so running the job again on that snapshot imports nothing.
    Returns ``signup_id, outcome, partner_id, partner_created, doc_id``.
    """
    t = tables(spark, source)
    path = work_dir(spark, "import_subscriptions", out)
    raw = t.signup_requests
    pending = raw.filter(F.coalesce(F.col("pending"), F.lit(True)))
    norm = normalize_signups_frame(pending).join(
        pending.select("signup_id", "qty", "total", "email", "postcode", "received_at"), "signup_id"
    )
    matched = _match(norm, t.partners)
    one = F.lit(1).alias("_one")

    # A name may lead to a sign-up that itself belongs to a group found by tax id.
    first = matched.where("match_kind = 'NEW'").select(F.col("signup_id").alias("group_id"), F.col("group_id").alias("_first"))
    matched = matched.join(first, "group_id", "left").withColumn("group_id", F.coalesce("_first", "group_id")).drop("_first")

    # New partners: one per NEW group, numbered above the current maximum id.
    groups = matched.filter(F.col("match_kind") == "NEW").select("group_id").distinct()
    groups = global_rank(groups, [F.asc("group_id")], "_n")
    top_partner = _max_id(t.partners, "partner_id")
    groups = groups.withColumn("_one", F.lit(1)).join(F.broadcast(top_partner), "_one").select(
        "group_id", (F.col("_max") + F.col("_n")).cast("bigint").alias("_new_id")
    )
    matched = matched.join(groups, "group_id", "left").withColumn(
        "partner_id", F.when(F.col("match_kind") == "NEW", F.col("_new_id")).otherwise(F.col("partner_id"))
    ).withColumn("partner_created", F.coalesce(F.col("signup_id") == F.col("group_id"), F.lit(False)))

    rows = norm.join(matched.select("signup_id", "partner_id", "partner_created"), "signup_id")
    rows = rows.withColumn("outcome", F.when(F.col("qty").isNull(), "REJECTED").otherwise("IMPORTED"))

    # New order ids for imported rows, above the current maximum document id.
    imported = global_rank(rows.filter(F.col("outcome") == "IMPORTED").select("signup_id"), [F.asc("signup_id")], "_d")
    top_doc = _max_id(t.doc_headers, "doc_id")
    imported = imported.withColumn("_one", F.lit(1)).join(F.broadcast(top_doc), "_one").select(
        "signup_id", (F.col("_max") + F.col("_d")).cast("bigint").alias("doc_id")
    )
    # Stage the decided rows once: every output below is derived from this copy,
    # so matching and numbering run a single time.
    rows.join(imported, "signup_id", "left").write.parquet(f"{path}/_staged_signups.parquet")
    rows = spark.read.parquet(f"{path}/_staged_signups.parquet")
    write_tables({"import_result": rows.select("signup_id", "outcome", "partner_id", "partner_created", "doc_id")}, path)
    done = spark.read.parquet(f"{path}/import_result.parquet")

    creators = rows.filter(F.col("partner_created"))
    new_partners = creators.select(
        "partner_id", F.lit("CUSTOMER").alias("kind"), "name", "tax_id",
        F.concat(F.coalesce("area_code", F.lit("")), F.col("phone")).alias("phone"),
        F.lower(F.trim("email")).alias("email"), F.to_date("received_at").alias("registered"),
        F.lit(None).cast("boolean").alias("opt_in"), "city", "state", "postcode", F.lit(None).cast("string").alias("referral"),
    )
    price = current_price(t).filter(F.col("product_id") == C.MAGAZINE_PRODUCT).select(F.col("price").alias("_price"), one)
    orders = rows.filter(F.col("outcome") == "IMPORTED").withColumn("_one", F.lit(1)).join(F.broadcast(price), "_one", "left")
    line_total = money(F.col("qty") * F.coalesce(F.col("_price"), F.lit(0)))
    header_cols = {f.name: F.lit(None).cast(f.dataType) for f in SCHEMAS["doc_headers"].fields}
    header_cols.update({
        "doc_id": F.col("doc_id"), "root_id": F.col("doc_id"), "op": F.lit(C.SUBSCRIPTION_OP), "partner_id": F.col("partner_id"),
        "store_id": F.lit(1), "doc_date": F.to_date("received_at"), "created_at": F.col("received_at"), "total": line_total,
        "freight": F.lit(0).cast(MONEY), "discount": F.lit(0).cast(MONEY), "tax_base": F.lit(0).cast(MONEY), "tax": F.lit(0).cast(MONEY),
        "confirmed": F.lit(False), "is_open": F.lit(True),
    })
    headers = orders.select(*[c.cast(f.dataType).alias(f.name) for f, c in zip(SCHEMAS["doc_headers"].fields, header_cols.values())])
    line_cols = {
        "doc_id": F.col("doc_id"), "seq": F.lit(1), "product_id": F.lit(C.MAGAZINE_PRODUCT), "role": F.lit(C.SOLD_ROLE),
        "unit": F.lit("UN"), "qty": F.col("qty"), "delivered_qty": F.lit(0), "unit_price": F.coalesce(F.col("_price"), F.lit(0)),
        "total": line_total, "discount": F.lit(0), "tax_base": F.lit(0), "tax": F.lit(0), "stock_sign": F.lit(-1),
        "is_reserve": F.lit(True), "unit_cost": F.lit(None), "is_open": F.lit(True),
    }
    lines = orders.select(*[line_cols[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS["doc_lines"].fields])
    rejects = rows.filter(F.col("outcome") == "REJECTED").select("signup_id", F.lit("NULL_QUANTITY").alias("reason"))
    processed = done.select("signup_id", F.lit(True).alias("_done"))
    signups = raw.join(processed, "signup_id", "left").withColumn(
        "pending", F.when(F.col("_done") == True, F.lit(False)).otherwise(F.col("pending"))
    ).drop("_done")
    write_tables({"signup_import_rejects": rejects}, path)
    none = spark.createDataFrame([], "doc_id long")
    write_snapshot(spark, t, {
        "partners": t.partners.unionByName(new_partners),
        "doc_headers": Replaced(none, headers),
        "doc_lines": Replaced(none, lines),
        "signup_requests": signups,
    }, path)
    return done


def duplicate_links(partners: DataFrame) -> DataFrame:
    """``partner_id, key`` edges: digits of the tax id, and the trimmed lower-cased e-mail."""
    tax = partners.select("partner_id", F.regexp_replace("tax_id", r"[^0-9]", "").alias("v")).filter(
        F.col("v").isNotNull() & (F.col("v") != "")
    ).select("partner_id", F.concat(F.lit("T:"), F.col("v")).alias("key"))
    mail = partners.select("partner_id", F.lower(F.trim("email")).alias("v")).filter(
        F.col("v").isNotNull() & (F.col("v") != "")
    ).select("partner_id", F.concat(F.lit("E:"), F.col("v")).alias("key"))
    return tax.unionByName(mail).distinct()


def duplicate_groups(links: DataFrame) -> DataFrame:
    """``partner_id, group_id`` for partners that share a key with another one, directly
    or through others; ``group_id`` is the smallest partner id of the group. Each key ties
    its partners to the smallest of them, so a key shared by many makes as many edges."""
    first = links.groupBy("key").agg(F.min("partner_id").alias("first"))
    edges = links.join(first, "key").where("partner_id <> first")
    return connected_groups(edges, "partner_id", "first").withColumnsRenamed({"node": "partner_id", "group": "group_id"})


def partner_duplicate_groups(spark, source) -> DataFrame:
    """Partners that are the same person through shared tax ids or e-mails, grouped
    transitively; the smallest id of each group survives."""
    t = tables(spark, source)
    groups = duplicate_groups(duplicate_links(t.partners))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") >= 2)
    return groups.join(sizes, "group_id").select("partner_id", "group_id", "group_size", F.col("group_id").alias("survivor"))


def resolve_chains(mapping: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``duplicate_id, survivor_id`` with chains followed to their end, and the rejected pairs with a reason.

    A duplicate with several survivors is SEVERAL_SURVIVORS and stays; one whose chain never
    ends is CYCLE. Every round doubles the length of the steps, so n rounds settle chains of
    2^n pairs; what is open after a round that settled nothing leads into a cycle.
    """
    pairs = mapping.select("duplicate_id", "survivor_id").where("duplicate_id <> survivor_id").distinct()
    several = pairs.groupBy("duplicate_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("duplicate_id")
    clear = pairs.join(several, "duplicate_id", "left_anti")
    onward = clear.select(F.col("duplicate_id").alias("survivor_id"), F.lit(True).alias("open"))
    now, left = stored(clear.join(onward, "survivor_id", "left").select("duplicate_id", "survivor_id", "open"), "merge-chains"), None
    while (still := now.where("open").count()) and still != left:
        left = still
        step = now.select(F.col("duplicate_id").alias("survivor_id"), F.col("survivor_id").alias("next"), F.col("open").alias("next_open"))
        moved = now.where("open").join(step, "survivor_id").select("duplicate_id", F.col("next").alias("survivor_id"), F.col("next_open").alias("open"))
        now = stored(now.where("open is null").unionByName(moved), "merge-chains")
    reject = lambda rows, reason: rows.select("duplicate_id", "survivor_id", F.lit(reason).alias("reason"))
    cycles = clear.join(now.where("open"), "duplicate_id", "left_semi")
    rejected = reject(pairs.join(several, "duplicate_id", "left_semi"), "SEVERAL_SURVIVORS").unionByName(reject(cycles, "CYCLE"))
    return now.where("open is null").select("duplicate_id", "survivor_id"), rejected


def merge_partners(spark, source, *, mapping: DataFrame | None = None, out: str | None = None) -> DataFrame:
    """Repoint documents and ledger entries of duplicate partners to their survivor
    and drop the duplicates; write the new partners, headers and entries snapshot.

    ``mapping`` holds ``duplicate_id, survivor_id`` pairs; by default the
    duplicate groups found in the partners table. Pairs whose survivor is not a
    known partner, duplicates with several survivors and cycles are rejected
    (written with the snapshot, with a reason) and not applied.
    """
    t = tables(spark, source)
    path = work_dir(spark, "merge_partners", out)
    if mapping is None:
        g = partner_duplicate_groups(spark, t)
        mapping = g.filter(F.col("partner_id") != F.col("survivor")).select(
            F.col("partner_id").alias("duplicate_id"), F.col("survivor").alias("survivor_id")
        )
    resolved, rejected = resolve_chains(mapping)
    known = t.partners.select(F.col("partner_id").alias("survivor_id"))
    good = resolved.join(known, "survivor_id", "left_semi")
    unknown = resolved.join(known, "survivor_id", "left_anti").withColumn("reason", F.lit("UNKNOWN_SURVIVOR"))
    rejected = rejected.unionByName(unknown)
    swap = good.select(F.col("duplicate_id").alias("partner_id"), F.col("survivor_id").alias("_to"))

    def repoint(df: DataFrame, how: str) -> DataFrame:
        cols = df.columns
        return df.join(swap, "partner_id", how).withColumn("partner_id", F.coalesce("_to", "partner_id")).select(*cols)

    partners = t.partners.join(swap, "partner_id", "left_anti")
    moved, entries = repoint(t.doc_headers, "inner"), repoint(t.ledger_entries, "left")
    headers = Replaced(moved.select("doc_id"), moved)
    write_tables({"merge_rejects": rejected}, path)
    new = write_snapshot(spark, t, {"partners": partners, "doc_headers": headers, "ledger_entries": entries}, path)
    docs = new.doc_headers.filter(F.col("partner_id").isNotNull()).groupBy("partner_id").agg(F.count(F.lit(1)).alias("n_docs"))
    ents = new.ledger_entries.filter(F.col("partner_id").isNotNull()).groupBy("partner_id").agg(F.count(F.lit(1)).alias("n_entries"))
    kept = new.partners.select("partner_id", F.lit(True).alias("kept"))
    rows = kept.join(docs, "partner_id", "full").join(ents, "partner_id", "full")
    return rows.select(
        "partner_id", F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"),
        F.coalesce("n_entries", F.lit(0)).cast("bigint").alias("n_entries"), F.coalesce("kept", F.lit(False)).alias("kept"),
    )


def backfill_partners(spark, source, *, out: str | None = None) -> DataFrame:
    """Fill missing partners of documents from the lowest other document of the same
    chain whose partner exists, and write the headers as a new snapshot."""
    t = tables(spark, source)
    path = work_dir(spark, "backfill_partners", out)
    h = t.doc_headers
    missing = h.filter(F.col("partner_id").isNull()).select("doc_id", "root_id")
    known = t.partners.select("partner_id")
    cand = h.filter(F.col("partner_id").isNotNull()).join(known, "partner_id", "left_semi").select(
        "root_id", F.col("doc_id").alias("_cand_doc"), F.col("partner_id").alias("_cand")
    )
    pairs = missing.join(cand, "root_id").filter(F.col("_cand_doc") != F.col("doc_id"))
    best = pairs.groupBy("doc_id").agg(F.min_by("_cand", "_cand_doc").alias("partner_id"))
    result = missing.join(best, "doc_id", "left").select("doc_id", "root_id", "partner_id", F.col("partner_id").isNotNull().alias("filled"))
    write_tables({"backfill_result": result}, path)
    result = spark.read.parquet(f"{path}/backfill_result.parquet")
    fill = result.filter("filled").select("doc_id", F.col("partner_id").alias("_fill"))
    filled = h.join(fill, "doc_id").withColumn("partner_id", F.col("_fill")).select(*h.columns)
    write_snapshot(spark, t, {"doc_headers": Replaced(fill.select("doc_id"), filled)}, path)
    return result


def orphan_orders(spark, source) -> DataFrame:
    """Sales orders without a partner with every candidate partner from other
    documents of the same chain, live or cancelled, and whether it is known."""
    t = tables(spark, source)
    h = t.doc_headers
    orphans = h.filter(F.col("op").isin(list(C.ORDER_OPS)) & F.col("partner_id").isNull()).select("doc_id", "root_id")
    others = h.filter(F.col("partner_id").isNotNull()).select(
        "root_id", F.col("doc_id").alias("_other"), F.col("partner_id").alias("candidate_id"), F.col("cancelled_at").isNotNull().alias("_c")
    )
    pairs = orphans.join(others, "root_id").filter(F.col("_other") != F.col("doc_id"))
    per = pairs.groupBy("doc_id", "candidate_id").agg(F.min(F.col("_c").cast("int")).alias("_all_cancelled"))
    per = per.join(t.partners.select(F.col("partner_id").alias("candidate_id"), F.lit(True).alias("_k")), "candidate_id", "left")
    found = per.select(
        "doc_id", "candidate_id", F.when(F.col("_all_cancelled") == 1, "CANCELLED").otherwise("LIVE").alias("source"),
        F.coalesce("_k", F.lit(False)).alias("known"),
    )
    none = orphans.join(found.select("doc_id"), "doc_id", "left_anti").select(
        "doc_id", F.lit(None).cast("bigint").alias("candidate_id"), F.lit(None).cast("string").alias("source"), F.lit(False).alias("known")
    )
    return found.unionByName(none)


RESOLVE_PARTNERS_SQL = """
WITH s AS (
  SELECT signup_id, substr(upper(trim(name)), 1, 39) AS name, regexp_replace(tax_id, '[./\\- ]', '', 'g') AS tax_id FROM signup_requests
), pt AS (
  SELECT regexp_replace(tax_id, '[./\\- ]', '', 'g') AS tax_id, min(partner_id) AS p FROM partners
  WHERE tax_id IS NOT NULL AND regexp_replace(tax_id, '[./\\- ]', '', 'g') <> '' GROUP BY 1
), pn AS (
  SELECT substr(upper(trim(name)), 1, 39) AS name, min(partner_id) AS p FROM partners GROUP BY 1
), m AS (
  SELECT s.*, CASE WHEN s.tax_id IS NOT NULL AND s.tax_id <> '' THEN pt.p END AS tp, pn.p AS np
  FROM s LEFT JOIN pt ON pt.tax_id = s.tax_id LEFT JOIN pn ON pn.name = s.name
), n AS (
  SELECT signup_id, tax_id, name,
         count(*) FILTER (WHERE tax_id IS NOT NULL AND tax_id <> '') OVER (PARTITION BY tax_id) AS tn,
         min(signup_id) OVER (PARTITION BY tax_id) AS tf, min(signup_id) OVER (PARTITION BY name) AS nf
  FROM m WHERE tp IS NULL AND np IS NULL
)
SELECT m.signup_id, CASE WHEN m.tp IS NOT NULL THEN 'TAX_ID' WHEN m.np IS NOT NULL THEN 'NAME' ELSE 'NEW' END AS match_kind,
       CAST(coalesce(m.tp, m.np, CASE WHEN n.tax_id IS NOT NULL AND n.tax_id <> '' AND n.tn > 1 THEN n.tf ELSE n.nf END) AS BIGINT) AS partner_id
FROM m LEFT JOIN n USING (signup_id)
"""

ORPHAN_ORDERS_SQL = """
WITH o AS (SELECT doc_id, root_id FROM doc_headers WHERE op IN (500, 501, 502, 503, 515) AND partner_id IS NULL),
c AS (
  SELECT o.doc_id, h.partner_id AS candidate_id, bool_and(h.cancelled_at IS NOT NULL) AS all_c
  FROM o JOIN doc_headers h ON h.root_id = o.root_id AND h.doc_id <> o.doc_id AND h.partner_id IS NOT NULL
  GROUP BY ALL
)
SELECT c.doc_id, c.candidate_id, CASE WHEN all_c THEN 'CANCELLED' ELSE 'LIVE' END AS source,
       EXISTS (SELECT 1 FROM partners p WHERE p.partner_id = c.candidate_id) AS known
FROM c
UNION ALL
SELECT doc_id, NULL, NULL, false FROM o WHERE doc_id NOT IN (SELECT doc_id FROM c)
"""

BACKFILL_PARTNERS_SQL = """
WITH m AS (SELECT doc_id, root_id FROM doc_headers WHERE partner_id IS NULL),
c AS (
  SELECT m.doc_id, arg_min(h.partner_id, h.doc_id) AS partner_id
  FROM m JOIN doc_headers h ON h.root_id = m.root_id AND h.doc_id <> m.doc_id AND h.partner_id IS NOT NULL
  WHERE h.partner_id IN (SELECT partner_id FROM partners)
  GROUP BY m.doc_id
)
SELECT m.doc_id, m.root_id, c.partner_id, c.partner_id IS NOT NULL AS filled FROM m LEFT JOIN c USING (doc_id)
"""

NORMALIZE_SIGNUPS_SQL = """
SELECT signup_id, substr(upper(trim(name)), 1, 39) AS name, regexp_replace(tax_id, '[./\\- ]', '', 'g') AS tax_id,
       substr(upper(trim(street)), 1, 59) AS street,
       CASE WHEN trim(number) IS NULL OR trim(number) = '' OR trim(number) = '0' THEN 'S/N' ELSE upper(trim(number)) END AS number,
       substr(upper(trim(district)), 1, 19) AS district, substr(upper(trim(city)), 1, 19) AS city, upper(trim(state)) AS state,
       CASE WHEN length(d) >= 10 THEN substr(d, 1, 2) END AS area_code,
       CASE WHEN length(d) >= 10 THEN substr(d, 3) ELSE d END AS phone
FROM (SELECT *, regexp_replace(phone, '[()\\-+ ]', '', 'g') AS d FROM signup_requests)
"""

PARTNER_DUPLICATE_GROUPS_SQL = """
WITH RECURSIVE e AS (
  SELECT partner_id, 'T:' || regexp_replace(tax_id, '[^0-9]', '', 'g') AS k FROM partners
  WHERE tax_id IS NOT NULL AND regexp_replace(tax_id, '[^0-9]', '', 'g') <> ''
  UNION
  SELECT partner_id, 'E:' || lower(trim(email)) FROM partners WHERE email IS NOT NULL AND lower(trim(email)) <> ''
), pairs AS (
  SELECT DISTINCT a.partner_id AS x, b.partner_id AS y FROM e a JOIN e b USING (k)
), walk(x, y) AS (
  SELECT x, y FROM pairs
  UNION
  SELECT w.x, p.y FROM walk w JOIN pairs p ON p.x = w.y
), g AS (SELECT x AS partner_id, min(y) AS group_id FROM walk GROUP BY x),
s AS (SELECT group_id, count(*) AS n FROM g GROUP BY group_id)
SELECT g.partner_id, g.group_id, s.n::BIGINT AS group_size, g.group_id AS survivor
FROM g JOIN s USING (group_id) WHERE s.n >= 2
"""

MERGE_PARTNERS_SQL = f"""
WITH grp AS ({PARTNER_DUPLICATE_GROUPS_SQL}),
m AS (SELECT partner_id AS dup, survivor FROM grp WHERE partner_id <> survivor),
d AS (SELECT coalesce(m.survivor, h.partner_id) AS p FROM doc_headers h LEFT JOIN m ON m.dup = h.partner_id WHERE h.partner_id IS NOT NULL),
en AS (SELECT coalesce(m.survivor, l.partner_id) AS p FROM ledger_entries l LEFT JOIN m ON m.dup = l.partner_id WHERE l.partner_id IS NOT NULL),
k AS (SELECT partner_id AS p FROM partners WHERE partner_id NOT IN (SELECT dup FROM m)),
ids AS (SELECT p FROM d UNION SELECT p FROM en UNION SELECT p FROM k)
SELECT ids.p AS partner_id,
       (SELECT count(*) FROM d WHERE d.p = ids.p)::BIGINT AS n_docs,
       (SELECT count(*) FROM en WHERE en.p = ids.p)::BIGINT AS n_entries,
       ids.p IN (SELECT p FROM k) AS kept
FROM ids
"""

IMPORT_SUBSCRIPTIONS_SQL = """
WITH s AS (
  SELECT signup_id, substr(upper(trim(name)), 1, 39) AS name, regexp_replace(tax_id, '[./\\- ]', '', 'g') AS tax_id, qty
  FROM signup_requests WHERE coalesce(pending, true)
), pt AS (
  SELECT regexp_replace(tax_id, '[./\\- ]', '', 'g') AS tax_id, min(partner_id) AS p FROM partners
  WHERE tax_id IS NOT NULL AND regexp_replace(tax_id, '[./\\- ]', '', 'g') <> '' GROUP BY 1
), pn AS (
  SELECT substr(upper(trim(name)), 1, 39) AS name, min(partner_id) AS p FROM partners GROUP BY 1
), m AS (
  SELECT s.*, CASE WHEN s.tax_id IS NOT NULL AND s.tax_id <> '' THEN pt.p END AS tp, pn.p AS np
  FROM s LEFT JOIN pt ON pt.tax_id = s.tax_id LEFT JOIN pn ON pn.name = s.name
), n AS (
  SELECT signup_id, tax_id,
         count(*) FILTER (WHERE tax_id IS NOT NULL AND tax_id <> '') OVER (PARTITION BY tax_id) AS tn,
         min(signup_id) OVER (PARTITION BY tax_id) AS tf, min(signup_id) OVER (PARTITION BY name) AS nf
  FROM m WHERE tp IS NULL AND np IS NULL
), g AS (
  SELECT signup_id, CASE WHEN tax_id IS NOT NULL AND tax_id <> '' AND tn > 1 THEN tf ELSE nf END AS grp FROM n
), gn AS (
  SELECT grp, (SELECT coalesce(max(partner_id), 0) FROM partners) + row_number() OVER (ORDER BY grp) AS new_id
  FROM (SELECT DISTINCT grp FROM g)
), r AS (
  SELECT m.signup_id, m.qty, coalesce(m.tp, m.np, gn.new_id) AS partner_id, coalesce(m.signup_id = g.grp, false) AS partner_created
  FROM m LEFT JOIN g USING (signup_id) LEFT JOIN gn USING (grp)
), d AS (
  SELECT signup_id, (SELECT coalesce(max(doc_id), 0) FROM doc_headers) + row_number() OVER (ORDER BY signup_id) AS doc_id
  FROM r WHERE qty IS NOT NULL
)
SELECT r.signup_id, CASE WHEN r.qty IS NULL THEN 'REJECTED' ELSE 'IMPORTED' END AS outcome,
       CAST(r.partner_id AS BIGINT) AS partner_id, r.partner_created, CAST(d.doc_id AS BIGINT) AS doc_id
FROM r LEFT JOIN d USING (signup_id)
"""
