"""Sales documents of both sources in one header shape, their lines, kinds and
the links between documents (corrections and settled advances)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoiceflow.functions.dates import parse_local_ts
from invoiceflow.functions.forms import ALL_VERSIONS, version_rows
from invoiceflow.functions.text import null_if_blank
from invoiceflow.sources.tables import Tables

BACKOFFICE = "backoffice"
POS = "pos"
# Lowest document id served by the back-office system.
BACKOFFICE_MIN_ID = 100_000_000_000_000
DEFAULT_LOCATION_CODE = "AA"

HEADER_COLUMNS = [
    "doc_id", "source", "till_id", "is_correction", "doc_number", "issued_at", "sold_at", "due_at",
    "payment_form_id", "description", "corrects_ref", "total", "buyer_tax_id", "buyer_id",
    "recipient_id", "is_net", "is_simplified", "is_advance", "is_margin",
]
# Carried for later sections; not part of the conformed header.
EXTRA_COLUMNS = ["registry_number", "advances", "payments", "link_no"]


def backoffice_headers(bo_headers: DataFrame) -> DataFrame:
    """Back-office rows in the common header shape."""
    return bo_headers.select(
        "doc_id", F.lit(BACKOFFICE).alias("source"), "till_id",
        (F.col("doc_type") == "correction").alias("is_correction"),
        "doc_number", "issued_at", "sold_at", "due_at", "payment_form_id", "description",
        F.when(F.col("corrects_id") != 0, F.col("corrects_id")).alias("corrects_ref"),
        "total", "buyer_tax_id", "buyer_id",
        null_if_blank(F.col("recipient_id")).alias("recipient_id"),
        "is_net", "is_simplified", "is_advance", "is_margin",
        "registry_number", "advances", "payments", F.lit(None).cast("bigint").alias("link_no"),
    )


def pos_headers(pos_register: DataFrame) -> DataFrame:
    """Till rows conformed: typed times, correction flag, gross basis, no advances."""
    adv_type = "array<struct<advance_id: bigint, description: string>>"
    pay_type = "array<struct<payment_id: bigint, payment_form_id: int>>"
    return pos_register.select(
        "doc_id", F.lit(POS).alias("source"), "till_id",
        (~F.coalesce(F.col("type_code") == "F", F.lit(False))).alias("is_correction"),
        "doc_number",
        parse_local_ts(F.col("issued_text")).alias("issued_at"),
        parse_local_ts(F.col("sold_text")).alias("sold_at"),
        parse_local_ts(F.col("due_text")).alias("due_at"),
        "payment_form_id", F.col("comment").alias("description"),
        F.when(F.col("corrects_link_no") != 0, F.col("corrects_link_no")).alias("corrects_ref"),
        "total", "buyer_tax_id", "buyer_id",
        null_if_blank(F.col("recipient_id")).alias("recipient_id"),
        F.lit(False).alias("is_net"),
        F.coalesce((F.col("buyer_id") == "") & (F.col("recipient_id") == ""), F.lit(False))
        .alias("is_simplified"),
        F.lit(False).alias("is_advance"), F.lit(False).alias("is_margin"),
        "registry_number", F.lit(None).cast(adv_type).alias("advances"),
        F.lit(None).cast(pay_type).alias("payments"), "link_no",
    )


def documents(t: Tables) -> DataFrame:
    """All documents of both sources, header columns plus carried columns."""
    return t.derived("documents", lambda: backoffice_headers(t.bo_headers).unionByName(
        pos_headers(t.pos_register)))


def unified_headers(t: Tables) -> DataFrame:
    return documents(t).select(*HEADER_COLUMNS)


def document_keys(t: Tables) -> DataFrame:
    """(doc_id, source) of every document."""
    return (t.bo_headers.select("doc_id", F.lit(BACKOFFICE).alias("source"))
            .unionByName(t.pos_register.select("doc_id", F.lit(POS).alias("source"))))


def route_documents(t: Tables, location_code: str = DEFAULT_LOCATION_CODE) -> DataFrame:
    """Which source serves each id, and whether that source has it."""
    keys = document_keys(t)
    to_backoffice = F.lit(location_code >= DEFAULT_LOCATION_CODE) & (F.col("doc_id") >= BACKOFFICE_MIN_ID)
    routed = F.when(to_backoffice, F.lit(BACKOFFICE)).otherwise(F.lit(POS))
    return (keys.groupBy("doc_id")
            .agg(F.max((F.col("source") == BACKOFFICE).cast("int")).alias("in_bo"),
                 F.max((F.col("source") == POS).cast("int")).alias("in_pos"))
            .select("doc_id", routed.alias("routed_source"),
                    F.when(to_backoffice, F.col("in_bo") == 1).otherwise(F.col("in_pos") == 1)
                    .alias("found")))


def stray_lines(t: Tables) -> DataFrame:
    """(doc_id, source) of lines without a document in their own source."""
    return t.derived("stray_lines", lambda: t.doc_lines.select("doc_id", "source").distinct().join(
        document_keys(t), ["doc_id", "source"], "left_anti"))


def own_lines(t: Tables) -> DataFrame:
    """Lines whose document exists in the lines' own source.

    Once the stray lines are written, the others are told by them and need not be moved.
    """
    if t.is_written("stray_lines"):
        return (t.doc_lines.where(F.col("doc_id").isNotNull() & F.col("source").isNotNull())
                .join(stray_lines(t), ["doc_id", "source"], "left_anti"))
    return t.doc_lines.join(document_keys(t), ["doc_id", "source"], "left_semi")


def settled_advances(bo_headers: DataFrame) -> DataFrame:
    """(doc_id, advance_id, description): distinct existing advances a document settles."""
    links = (bo_headers.select("doc_id", F.explode("advances").alias("a"))
             .select("doc_id", F.col("a.advance_id").alias("advance_id"),
                     F.col("a.description").alias("description"))
             .filter(F.col("advance_id").isNotNull()))
    existing = bo_headers.select(F.col("doc_id").alias("advance_id"))
    return (links.join(existing, "advance_id", "left_semi")
            .groupBy("doc_id", "advance_id").agg(F.min("description").alias("description")))


def link_advances(t: Tables) -> DataFrame:
    adv = t.bo_headers.select(
        F.col("doc_id").alias("advance_id"),
        F.rtrim("doc_number").alias("advance_number"),
        F.col("sold_at").alias("advance_sold_at"),
        F.col("total").alias("advance_total"),
        null_if_blank(F.col("registry_number")).alias("advance_registry_number"))
    return (settled_advances(t.bo_headers).join(adv, "advance_id")
            .select("doc_id", "advance_id", "description", "advance_number", "advance_sold_at",
                    "advance_total", "advance_registry_number"))


def classify_invoices(t: Tables) -> DataFrame:
    """Invoice kind per document; the first matching rule wins."""
    with_adv = settled_advances(t.bo_headers).select("doc_id").distinct().withColumn("has_adv", F.lit(True))
    docs = documents(t).select("doc_id", "source", "is_correction", "is_advance", "is_simplified")
    d = docs.join(with_adv, "doc_id", "left")
    inv = ~F.col("is_correction")
    corr = F.col("is_correction")
    adv_false = F.col("is_advance") == F.lit(False)
    adv_true = F.col("is_advance") == F.lit(True)
    kind = (F.when(F.col("has_adv"), "ROZ")
            .when(inv & adv_false, "VAT")
            .when(inv & adv_true, "ZAL")
            .when(inv & (F.col("is_simplified") == F.lit(True)), "UPR")
            .when(corr & adv_false, "KOR")
            .when(corr & adv_true, "KOR_ZAL")
            .otherwise("VAT"))
    return d.select("doc_id", "source", kind.alias("kind"))


def link_corrected_backoffice(t: Tables) -> DataFrame:
    bo = t.bo_headers
    corr = bo.filter((F.col("doc_type") == "correction") & (F.col("corrects_id") != 0)).select(
        "doc_id", F.col("corrects_id").alias("original_id"))
    orig = bo.select(F.col("doc_id").alias("original_id"),
                     F.rtrim("doc_number").alias("original_number"),
                     F.col("issued_at").alias("original_issued_at"),
                     null_if_blank(F.col("registry_number")).alias("original_registry_number"))
    return corr.join(orig, "original_id").select(
        "doc_id", "original_id", "original_number", "original_issued_at", "original_registry_number")


def link_corrected_pos(t: Tables) -> DataFrame:
    pos = t.pos_register
    corr = (pos.filter(~F.coalesce(F.col("type_code") == "F", F.lit(False))
                       & (F.col("corrects_link_no") != 0))
            .select("doc_id", "till_id", F.col("corrects_link_no").alias("link_no")))
    orig = pos.select(
        "till_id", "link_no",
        F.struct(F.col("doc_id").alias("original_id"),
                 F.rtrim("doc_number").alias("original_number"),
                 parse_local_ts(F.col("issued_text")).alias("original_issued_at"),
                 null_if_blank(F.col("registry_number")).alias("original_registry_number"))
        .alias("o"))
    # Lowest original doc_id wins: min over a struct led by the id.
    return (corr.join(orig, ["till_id", "link_no"])
            .groupBy("doc_id").agg(F.min("o").alias("o"))
            .select("doc_id", "o.*"))


def corrected_originals(t: Tables) -> DataFrame:
    """Originals of corrections of both sources."""
    return link_corrected_backoffice(t).unionByName(link_corrected_pos(t))


def correction_details(t: Tables, versions: tuple[int, ...] = ALL_VERSIONS) -> DataFrame:
    reason_src = documents(t).select("doc_id", "description")
    reason = F.when(F.trim("description") != "", F.trim("description")).otherwise(F.lit("Korekta dokumentu"))
    base = corrected_originals(t).join(reason_src, "doc_id").select(
        "doc_id", reason.alias("reason"),
        F.to_date("original_issued_at").alias("original_date"),
        "original_number", "original_registry_number")
    return base.select("*", version_rows(versions)).select(
        "doc_id", "version", "reason",
        F.when(F.col("version") == 1, F.lit(1)).alias("correction_type"),
        "original_date", "original_number",
        F.when((F.col("version") == 2) & F.col("original_registry_number").isNotNull(), F.lit(1))
        .alias("registry_flag"),
        "original_registry_number")


def advance_references(t: Tables) -> DataFrame:
    la = link_advances(t)
    v1 = la.select("doc_id", "advance_id", F.lit(1).alias("version"),
                   F.col("advance_number").alias("reference"), F.lit(False).alias("is_registered"))
    reg = F.col("advance_registry_number").isNotNull()
    v2 = la.select("doc_id", "advance_id", F.lit(2).alias("version"),
                   F.when(reg, F.col("advance_registry_number")).otherwise(F.col("advance_number"))
                   .alias("reference"), reg.alias("is_registered"))
    return v1.unionByName(v2)


def correction_chain_final(t: Tables) -> DataFrame:
    """Root document and depth of every correction chain, by pointer jumping.

    Every document keeps a jump target and the number of pointers that jump
    covers. Each round replaces the target by the target's own target, so the
    covered length doubles and a chain of length n resolves in about log2(n)
    rounds, each one join. Chains are contiguous, so a round that resolves no
    new document leaves only documents on, or leading into, a cycle; those get
    NULLs. Each round's state is checkpointed to keep the plan short.
    """
    from invoiceflow.session import ensure_checkpoint_dir

    bo = t.bo_headers.select("doc_id", "corrects_id")
    ids = bo.select(F.col("doc_id").alias("target"))
    edges = (bo.filter(F.col("corrects_id") != 0)
             .select("doc_id", F.col("corrects_id").alias("target"))
             .join(ids, "target", "left_semi"))
    nodes = (edges.select("doc_id").unionByName(edges.select(F.col("target").alias("doc_id")))
             .distinct())
    ensure_checkpoint_dir(t.spark)
    state = (nodes.join(edges, "doc_id", "left")
             .select("doc_id",
                     F.coalesce("target", "doc_id").alias("anc"),
                     F.when(F.col("target").isNotNull(), 1).otherwise(0).cast("bigint").alias("depth"),
                     F.col("target").isNull().alias("done"))
             .checkpoint())
    moving = state.filter(~F.col("done")).count()
    while moving:
        look = state.select(F.col("doc_id").alias("anc"), F.col("anc").alias("anc2"),
                            F.col("depth").alias("depth2"), F.col("done").alias("done2"))
        state = (state.join(look, "anc", "left")
                 .select("doc_id",
                         F.when(F.col("done"), F.col("anc")).otherwise(F.col("anc2")).alias("anc"),
                         F.when(F.col("done"), F.col("depth"))
                         .otherwise(F.col("depth") + F.col("depth2")).alias("depth"),
                         (F.col("done") | F.col("done2")).alias("done"))
                 .checkpoint())
        still = state.filter(~F.col("done")).count()
        if still == moving:
            break
        moving = still
    resolved = state.select(
        "doc_id",
        F.when(F.col("done"), F.col("anc")).alias("root_id"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"))
    sizes = (resolved.filter(F.col("root_id").isNotNull())
             .groupBy("root_id").agg(F.count("*").alias("chain_size")))
    return (resolved.join(sizes, "root_id", "left")
            .select("doc_id", "root_id", "depth", "chain_size"))
