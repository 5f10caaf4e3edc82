"""Purchase invoices read from their XML: quarantine, delivery lines and the
supplier block, for both form versions in one pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoiceflow.functions.dates import parse_iso_date
from invoiceflow.sources.payloads import NS_V1, NS_V2, parse_invoices, unwrap_invoice_payloads

MONEY = "decimal(19,2)"
_INT = r"^-?[0-9]+$"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
_NUMBER_LABEL = r"^-?[0-9]+(\.[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _lines(version: Column) -> Column:
    fa = F.get(F.col("doc.Fa"), 0)
    return F.when(version == 1, fa["FaWiersze"]["FaWiersz"]).when(version == 2, fa["FaWiersz"])


def _bad_decimal(c: Column) -> Column:
    return c.isNotNull() & ~c.rlike(_DECIMAL)


def _bad_line(x: Column) -> Column:
    nr = x["NrWierszaFa"]
    return (nr.isNull() | ~nr.rlike(_INT) | nr.try_cast("int").isNull()
            | _bad_decimal(x["P_8B"]) | _bad_decimal(x["P_9A"]) | _bad_decimal(x["P_9B"])
            | _bad_decimal(x["P_11"]) | _bad_decimal(x["P_11A"]))


def checked_payloads(messages: DataFrame) -> DataFrame:
    """Parsed payloads with ``reason``: NULL when importable, else the first failing check."""
    p = parse_invoices(unwrap_invoice_payloads(messages))
    malformed = F.col("xml").isNull() | F.col("doc").isNull() | F.col("doc._corrupt_record").isNotNull()
    unknown = ~F.coalesce(F.col("namespace").isin(NS_V1, NS_V2), F.lit(False))
    p6 = F.get(F.get(F.col("doc.Fa"), 0)["P_6"], 0)
    bad_date = p6.isNotNull() & parse_iso_date(p6).isNull()
    bad_lines = F.coalesce(F.exists(_lines(F.col("version")), _bad_line), F.lit(False))
    reason = (F.when(malformed, F.lit("malformed_xml"))
              .when(unknown, F.lit("unknown_namespace"))
              .when(bad_date | bad_lines, F.lit("bad_value")))
    return p.withColumn("reason", reason)


def quarantine_payloads(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()).select("message_id", "reason")


def accepted_payloads(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull())


def vat_label(rate_text: Column) -> Column:
    cut = F.left(rate_text, F.lit(7))
    return F.when(cut.rlike(_NUMBER_LABEL), F.concat(cut, F.lit("%"))).otherwise(cut)


def delivery_lines(accepted: DataFrame, with_basis: bool = False) -> DataFrame:
    """Typed lines per message, equal lines once, numbered by line_no then the other columns.

    ``with_basis`` adds is_gross: whether the line's value is a gross one.
    """
    def typed(x: Column) -> Column:
        return F.struct(
            x["NrWierszaFa"].try_cast("int").alias("line_no"),
            F.rtrim(F.left(x["P_7"], F.lit(50))).alias("item_name"),
            F.trim(F.left(x["P_8A"], F.lit(5))).alias("item_unit"),
            x["P_8B"].try_cast("decimal(19,5)").alias("quantity"),
            F.coalesce(x["P_9A"], x["P_9B"]).try_cast(MONEY).alias("price"),
            F.coalesce(x["P_11A"], x["P_11"]).try_cast(MONEY).alias("value"),
            vat_label(x["P_12"]).alias("vat_label"),
            x["P_9A"].isNotNull().alias("is_net"),
            *([x["P_11A"].isNotNull().alias("is_gross")] if with_basis else []))

    rows = F.array_sort(F.array_distinct(F.transform(_lines(F.col("version")), typed)))
    return (accepted.select("message_id", F.posexplode(rows).alias("pos", "l"))
            .select("message_id", (F.col("pos") + 1).cast("int").alias("position"), "l.*"))


def _first(arr: Column) -> Column:
    return F.get(arr, 0)


def suppliers(accepted: DataFrame) -> DataFrame:
    """One supplier row per payload that has identification, an address and ``Fa``."""
    v = F.col("version")
    p1 = F.col("doc.Podmiot1")
    ident = _first(p1["DaneIdentyfikacyjne"])
    adres = _first(p1["Adres"])
    pol = _first(adres["AdresPol"])
    fa = _first(F.col("doc.Fa"))
    platnosc = _first(fa["Platnosc"])
    contacts = p1["DaneKontaktowe"]

    def first_contact(field: str) -> Column:
        found = F.filter(F.transform(contacts, lambda c: c[field]), lambda a: a.isNotNull())
        return _first(F.flatten(found))

    v1_due = _first(_first(platnosc["TerminyPlatnosci"])["TerminPlatnosci"])
    v2_due = _first(F.flatten(F.filter(F.transform(platnosc["TerminPlatnosci"], lambda x: x["Termin"]),
                                       lambda a: a.isNotNull())))
    has_address = F.when(v == 1, pol.isNotNull()).otherwise(adres.isNotNull())
    empty = F.lit("")
    l1 = _first(adres["AdresL1"])
    l2 = _first(adres["AdresL2"])
    v2_postcode = F.regexp_extract(F.concat(F.coalesce(l1, empty), F.lit(" "), F.coalesce(l2, empty)),
                                   r"([0-9]{2}-[0-9]{3})", 1)

    def pick(v1: Column, v2: Column) -> Column:
        return F.when(v == 1, v1).otherwise(v2)

    none = F.lit(None).cast("string")
    return (accepted.filter(ident.isNotNull() & has_address & fa.isNotNull())
            .select(
                "message_id", "version",
                _first(ident["NIP"]).alias("tax_id"),
                pick(_first(ident["PelnaNazwa"]), _first(ident["Nazwa"])).alias("full_name"),
                pick(_first(ident["NazwaHandlowa"]), empty).alias("trade_name"),
                pick(_first(ident["ImiePierwsze"]), empty).alias("first_name"),
                pick(_first(ident["Nazwisko"]), empty).alias("last_name"),
                pick(_first(pol["KodKraju"]), _first(adres["KodKraju"])).alias("country_code"),
                pick(_first(pol["Ulica"]), empty).alias("street"),
                pick(_first(pol["NrDomu"]), empty).alias("house_no"),
                pick(_first(pol["NrLokalu"]), empty).alias("flat_no"),
                pick(_first(pol["Miejscowosc"]), empty).alias("city"),
                pick(_first(pol["KodPocztowy"]), v2_postcode).alias("postcode"),
                pick(none, l1).alias("address_1"),
                pick(none, l2).alias("address_2"),
                pick(_first(p1["Email"]), first_contact("Email")).alias("email"),
                pick(_first(p1["Telefon"]), first_contact("Telefon")).alias("phone"),
                parse_iso_date(_first(fa["P_6"])).alias("invoice_date"),
                parse_iso_date(pick(v1_due, v2_due)).alias("due_date")))


def invoice_numbers(accepted: DataFrame) -> DataFrame:
    """(message_id, invoice_number): trimmed ``Fa/P_2``."""
    num = F.trim(_first(_first(F.col("doc.Fa"))["P_2"]))
    return accepted.select("message_id", num.alias("invoice_number"))


def first_deliveries(accepted: DataFrame) -> DataFrame:
    """Payloads without those that repeat an invoice: of one supplier tax id and number the lowest message counts.

    A payload without tax id or number is an invoice of its own.
    """
    tax = F.trim(_first(_first(F.col("doc.Podmiot1")["DaneIdentyfikacyjne"])["NIP"]))
    keyed = accepted.select("message_id", tax.alias("tax_id")).join(invoice_numbers(accepted), "message_id")
    named = F.coalesce((F.col("tax_id") != "") & (F.col("invoice_number") != ""), F.lit(False))
    firsts = keyed.filter(named).groupBy("tax_id", "invoice_number").agg(F.min("message_id").alias("message_id")).select("message_id")
    return accepted.join(keyed.filter(~named).select("message_id").unionByName(firsts), "message_id", "left_semi")


def duplicate_purchase_invoices(accepted: DataFrame) -> DataFrame:
    s = suppliers(accepted).select("message_id", "tax_id")
    n = invoice_numbers(accepted)
    return (s.join(n, "message_id")
            .filter(F.col("tax_id").isNotNull() & F.col("invoice_number").isNotNull())
            .groupBy("tax_id", "invoice_number")
            .agg(F.countDistinct("message_id").alias("messages"),
                 F.min("message_id").alias("first_message_id"),
                 F.max("message_id").alias("last_message_id"))
            .filter(F.col("messages") >= 2))
