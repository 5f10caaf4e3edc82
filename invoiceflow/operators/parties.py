"""Counterparties: cleaned identifiers, the seller of each till, and the
buyer, recipient and seller sections of the invoice form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoiceflow.operators.documents import documents
from invoiceflow.functions.forms import ALL_VERSIONS, version_rows
from invoiceflow.functions.text import (contact_first_name, contact_last_name, is_blank,
                                        join_nonblank, not_blank, null_if_blank, strip_id)
from invoiceflow.sources.tables import Tables

DEFAULT_COUNTRY = "PL"


def clean_parties(parties: DataFrame) -> DataFrame:
    return parties.select(
        "party_id",
        strip_id(F.col("tax_id")).alias("clean_tax_id"),
        strip_id(F.col("account")).alias("clean_account"),
        contact_first_name(F.col("contact")).alias("first_name"),
        contact_last_name(F.col("contact")).alias("last_name"),
        null_if_blank(F.col("email")).alias("email"),
        null_if_blank(F.col("phone")).alias("phone"))


def till_companies(companies: DataFrame) -> DataFrame:
    """(till_id, company_id): the lowest live company listing each till."""
    return (companies.filter(F.col("is_deleted") == F.lit(False))
            .select("company_id", F.explode("till_ids").alias("till_id"))
            .filter(F.col("till_id").isNotNull())
            .groupBy("till_id").agg(F.min("company_id").alias("company_id")))


SELLER_COLUMNS = [
    "till_id", "company_id", "party_id", "name1", "name2", "name3", "city", "street", "house_no",
    "postcode", "email", "phone", "regon", "tax_id", "eu_tax_id", "account", "country_code", "footer",
    "issue_place",
]


def sellers(t: Tables) -> DataFrame:
    """Seller per till with the contract columns plus the party city and bank name."""
    return t.derived("sellers", lambda: _sellers(t))


def _sellers(t: Tables) -> DataFrame:
    c = t.companies.alias("c")
    p = t.parties.alias("p")
    tc = till_companies(t.companies)
    j = tc.join(c, "company_id").join(p, F.col("c.party_id") == F.col("p.party_id"), "left")

    def pref(name: str) -> F.Column:
        return F.coalesce(F.col(f"p.{name}"), F.col(f"c.{name}")).alias(name)

    return j.select(
        "till_id", "company_id", F.col("c.party_id").alias("party_id"),
        pref("name1"), pref("name2"), F.col("c.name3").alias("name3"), pref("city"), pref("street"),
        F.col("p.house_no").alias("house_no"), F.col("p.postcode").alias("postcode"),
        F.col("p.email").alias("email"), pref("phone"), F.col("p.regon").alias("regon"),
        strip_id(F.coalesce(F.col("p.tax_id"), F.col("c.tax_id"))).alias("tax_id"),
        pref("eu_tax_id"),
        strip_id(F.when(not_blank(F.col("c.account")), F.col("c.account")).otherwise(F.col("p.account")))
        .alias("account"),
        F.coalesce(F.col("p.country_code"), F.lit(DEFAULT_COUNTRY)).alias("country_code"),
        F.col("c.footer").alias("footer"), F.col("c.issue_place").alias("issue_place"),
        F.col("p.city").alias("party_city"), F.col("c.city").alias("company_city"),
        F.col("c.bank_name").alias("bank_name"))


def resolve_sellers(t: Tables) -> DataFrame:
    return sellers(t).select(*SELLER_COLUMNS)


def seller_block(resolved: DataFrame, versions: tuple[int, ...] = ALL_VERSIONS) -> DataFrame:
    v1 = F.col("version") == 1
    return resolved.select("*", version_rows(versions)).select(
        "till_id", "version", "tax_id",
        join_nonblank(F.col("name1"), F.col("name2"), F.col("name3"), trim=True).alias("name"),
        "country_code",
        F.when(v1, F.col("street")).alias("street"),
        F.when(v1, F.col("house_no")).alias("house_no"),
        F.when(v1, F.col("city")).alias("city"),
        F.when(v1, F.col("postcode")).alias("postcode"),
        F.when(~v1, join_nonblank(F.col("street"), F.col("house_no"), trim=True)).alias("address_1"),
        F.when(~v1, join_nonblank(F.col("postcode"), F.col("city"), trim=True)).alias("address_2"),
        "email", "phone")


def seller_registries(resolved: DataFrame) -> DataFrame:
    pos = F.instr(F.col("footer"), "BDO: ")
    digits = F.col("footer").substr(pos + 5, F.lit(9))
    return resolved.select(
        "till_id", null_if_blank(F.col("regon")).alias("regon"),
        F.when((pos > 0) & digits.rlike(r"^[0-9]{9}$"), digits).alias("bdo"))


def footer_lines(companies: DataFrame, standing_footer: str | None = None) -> DataFrame:
    """Footer texts per till: company footer, then the standing footer."""
    tc = till_companies(companies)
    c = companies.select("company_id", "footer")
    texts = F.array_compact(F.array(
        F.when(not_blank(F.col("footer")), F.col("footer")),
        F.lit(standing_footer if standing_footer and standing_footer.strip(" ") else None).cast("string")))
    return (tc.join(c, "company_id")
            .select("till_id", F.posexplode(texts).alias("pos", "text"))
            .select("till_id", (F.col("pos") + 1).cast("int").alias("position"), "text"))


def _house_with_flat(house: F.Column, flat: F.Column) -> F.Column:
    return F.when(not_blank(flat), F.concat(F.coalesce(house, F.lit("")), F.lit("/"), flat)).otherwise(house)


def _tax_by_mask(rec: str) -> F.Column:
    m = F.col(f"{rec}.mask")
    return (F.when(F.col(rec).isNull(), F.lit(None))
            .when((m.bitwiseAND(2)) != 0, F.col(f"{rec}.eu_id"))
            .when((m.bitwiseAND(1)) != 0, F.col(f"{rec}.domestic_id"))
            .otherwise(F.coalesce(F.col(f"{rec}.searched_id"), F.col(f"{rec}.domestic_id"))))


def _doc_parties(t: Tables) -> DataFrame:
    return documents(t).select("doc_id", "buyer_id", "recipient_id", "buyer_tax_id", "description")


def buyer_identity(t: Tables, versions: tuple[int, ...] = ALL_VERSIONS) -> DataFrame:
    p = t.parties.select(F.col("party_id").alias("buyer_id"), "name1", "name2", "contact", "email",
                         "phone", "customer_no", F.col("tax_ids").alias("rec"))
    d = _doc_parties(t).join(p, "buyer_id", "left").select("*", version_rows(versions))
    m = F.col("rec.mask")
    v1 = F.col("version") == 1
    no_mask = F.col("rec").isNull() | m.isNull() | (m == 0)
    tax_id = (F.when(no_mask, F.when(v1, F.col("buyer_tax_id")))
              .when(m.bitwiseAND(2) != 0,
                    F.when(v1, F.concat(F.coalesce(F.col("rec.eu_prefix"), F.lit("")), F.col("rec.eu_id")))
                    .otherwise(F.col("rec.eu_id")))
              .when(~v1 & (m.bitwiseAND(1) != 0), F.col("rec.domestic_id"))
              .otherwise(F.coalesce(F.col("rec.searched_id"), F.col("rec.domestic_id"))))
    name = (F.when(F.col("rec").isNull(), F.lit(None))
            .when(v1 & (m == 0), join_nonblank(F.col("name1"), contact_first_name(F.col("contact")),
                                               contact_last_name(F.col("contact"))))
            .otherwise(join_nonblank(F.col("name1"), F.col("name2"))))
    return d.select(
        "doc_id", "version",
        F.when(F.col("rec").isNotNull() & (m == 0), F.lit(1)).alias("no_id"),
        tax_id.alias("tax_id"), name.alias("name"),
        null_if_blank(F.col("email")).alias("email"), null_if_blank(F.col("phone")).alias("phone"),
        null_if_blank(F.col("customer_no")).alias("customer_no"))


def buyer_address(t: Tables) -> DataFrame:
    d = _doc_parties(t)
    p = t.parties
    v1_party = F.when(not_blank(F.col("recipient_id")), F.col("recipient_id")).otherwise(F.col("buyer_id"))
    v1 = (d.select("doc_id", v1_party.alias("party_id"))
          .join(p, "party_id")
          .withColumn("city_v", F.when(not_blank(F.col("city")), F.col("city")).otherwise(F.col("post_office")))
          .select("doc_id", F.lit(1).alias("version"),
                  F.coalesce("country_code", F.lit(DEFAULT_COUNTRY)).alias("country_code"),
                  "street",
                  F.when(is_blank(F.col("house_no")), F.lit("0")).otherwise(F.col("house_no")).alias("house_no"),
                  F.col("city_v").alias("city"),
                  F.when(not_blank(F.col("city_v")), F.col("postcode")).alias("postcode"),
                  F.lit(None).cast("string").alias("address_1"),
                  F.lit(None).cast("string").alias("address_2")))
    only_office = is_blank(F.col("postcode")) & is_blank(F.col("city"))
    line2 = F.when(only_office, null_if_blank(F.col("post_office"))).otherwise(
        join_nonblank(F.col("postcode"), F.col("city"), F.col("street"),
                      _house_with_flat(F.col("house_no"), F.col("flat_no"))))
    none = F.lit(None).cast("string")
    v2 = (d.select("doc_id", F.col("buyer_id").alias("party_id"))
          .join(p, "party_id")
          .select("doc_id", F.lit(2).alias("version"),
                  F.coalesce("country_code", F.lit(DEFAULT_COUNTRY)).alias("country_code"),
                  none.alias("street"), none.alias("house_no"), none.alias("city"), none.alias("postcode"),
                  join_nonblank(F.col("name1"), F.col("name2")).alias("address_1"),
                  line2.alias("address_2")))
    return v1.unionByName(v2)


def recipient_party(t: Tables) -> DataFrame:
    d = _doc_parties(t).filter(not_blank(F.col("recipient_id"))
                              & ~F.col("recipient_id").eqNullSafe(F.col("buyer_id")))
    p = t.parties.withColumnRenamed("party_id", "recipient_id")
    j = d.select("doc_id", "recipient_id").join(p, "recipient_id")
    m = F.col("tax_ids.mask")
    name = join_nonblank(F.col("name1"), F.col("name2"))
    return j.select(
        "doc_id", F.col("recipient_id").alias("party_id"),
        F.when(m == 0, F.lit(1)).alias("no_id"),
        _tax_by_mask("tax_ids").alias("tax_id"),
        name.alias("name"),
        F.coalesce("country_code", F.lit(DEFAULT_COUNTRY)).alias("country_code"),
        name.alias("address_1"),
        join_nonblank(F.col("postcode"), F.col("post_office"), F.col("street"),
                      _house_with_flat(F.col("house_no"), F.col("flat_no"))).alias("address_2"),
        null_if_blank(F.col("email")).alias("email"), null_if_blank(F.col("phone")).alias("phone"),
        F.lit(4).alias("role"), null_if_blank(F.col("customer_no")).alias("customer_no"))


def transaction_markers(t: Tables) -> DataFrame:
    d = _doc_parties(t)
    judged = F.when(not_blank(F.col("recipient_id")), F.col("recipient_id")).otherwise(F.col("buyer_id"))
    rel = t.parties.select(F.col("party_id").alias("judged"), "is_related")
    return (d.select("doc_id", "description", judged.alias("judged"))
            .join(rel, "judged", "left")
            .select("doc_id",
                    F.when(F.lower(F.col("description")).contains("do transakcji"), F.lit(1)).alias("fp"),
                    F.when(F.col("is_related") == F.lit(True), F.lit(1)).alias("tp")))
