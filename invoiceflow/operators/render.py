"""Invoice documents: every section gathered under its document as one nested
record, then serialised with ``to_xml`` in the element order of the form.

Header-level sections are joined one row per document. Repeated sections
(lines, notes, advances, deductions, terms, order lines, footers) are
aggregated once per document with ``collect_list`` and sorted by their order
key, so each document's record is built where its rows already are.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from invoiceflow.functions.dates import month_start
from invoiceflow.operators import documents as docs
from invoiceflow.operators import gtu, identity, lines, notes, parties, payments, vat
from invoiceflow.session import bounded, written
from invoiceflow.sources.payloads import NS_V1, NS_V2
from invoiceflow.sources.tables import Tables

NS_EDT = {1: "http://crd.gov.pl/xml/schematy/dziedzinowe/mf/2021/06/09/eD/DefinicjeTypy/",
          2: "http://crd.gov.pl/xml/schematy/dziedzinowe/mf/2022/01/05/eD/DefinicjeTypy/"}
NS_XSI = "http://www.w3.org/2001/XMLSchema-instance"
NAMESPACES = {1: NS_V1, 2: NS_V2}
XML_OPTIONS = {"rowTag": "Faktura", "indent": "", "validateName": "false"}
#: Control characters but tab and line ends, and the two code points that XML forbids besides.
_ILLEGAL = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x7F-\\x9F\\uFFFE\\uFFFF]"


def clean_text(c: Column) -> Column:
    """Text without control characters and others that XML forbids."""
    return F.regexp_replace(c, _ILLEGAL, "")


def clean_record(c: Column, kind: DataType) -> Column:
    """A nested record with every text in it cleaned."""
    if isinstance(kind, StringType):
        return clean_text(c)
    if isinstance(kind, StructType):
        return F.when(c.isNotNull(), F.struct(*[clean_record(c.getField(f.name), f.dataType).alias(f.name) for f in kind]))
    if isinstance(kind, ArrayType):
        return F.transform(c, lambda x: clean_record(x, kind.elementType))
    return c


def opt(**fields: Column) -> Column:
    """A struct that is NULL (and so left out) when all of its fields are NULL."""
    present = functools.reduce(lambda a, b: a | b, [v.isNotNull() for v in fields.values()])
    return F.when(present, F.struct(*[v.alias(k) for k, v in fields.items()]))


def _sorted_list(df: DataFrame, key: str, order: list[str], element: Column, name: str) -> DataFrame:
    """One row per ``key`` with the elements sorted by ``order``."""
    packed = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], element.alias("e"))
    return (df.groupBy(key).agg(F.sort_array(F.collect_list(packed)).alias("_l"))
            .select(key, F.transform("_l", lambda x: x["e"]).alias(name)))


def _ts_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")


def _date_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def gather_by_document(t: Tables, frames: list[DataFrame]) -> DataFrame:
    """Columns of several frames, each with at most one row per document, side by side in one row per document.

    Instead of a chain of joins, every frame is packed into one struct column
    of a shared wide shape, the frames are unioned, and one aggregation by
    document picks each frame's struct: one shuffle for all of them.
    """
    packed = []
    for i, f in enumerate(frames):
        cols = [c for c in f.columns if c != "doc_id"]
        packed.append((f"_s{i}", f.select("doc_id", F.struct(*cols).alias(f"_s{i}")), cols))
    wide = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [df for _, df, _ in packed])
    types = [name for name, _, _ in packed]
    grouped = t.by_document(wide).groupBy("doc_id").agg(*[F.max(n).alias(n) for n in types])
    return grouped.select("doc_id", *[F.col(f"{name}.{c}").alias(c) for name, _, cols in packed for c in cols])


def _only(df: DataFrame, ids: DataFrame | None) -> DataFrame:
    """``df`` restricted to the documents in ``ids`` (all of them when ``ids`` is None)."""
    if ids is None:
        return df
    return df.join(ids.select("doc_id"), "doc_id", "left_semi")


def export_rejects(t: Tables, ids: DataFrame | None = None) -> DataFrame:
    """Documents without a seller or without own lines; no_seller comes first.

    ``ids`` (a frame with ``doc_id``) limits the check to those documents.
    """
    d = _only(docs.documents(t).select("doc_id", "source", "till_id"), ids)
    has_seller = parties.till_companies(t.companies).select("till_id", F.lit(True).alias("seller"))
    has_lines = docs.own_lines(t).select("doc_id", "source").distinct().withColumn("has_lines", F.lit(True))
    j = d.join(has_seller, "till_id", "left").join(has_lines, ["doc_id", "source"], "left")
    reason = (F.when(F.col("seller").isNull(), F.lit("no_seller"))
              .when(F.col("has_lines").isNull(), F.lit("no_lines")))
    return j.select("doc_id", "source", reason.alias("reason")).filter(F.col("reason").isNotNull())


def nest_invoices(t: Tables, version: int = 2, pin_hubs: bool = True, ids: DataFrame | None = None,
                  cash_accounting: bool = False, standing_footer: str | None = None) -> DataFrame:
    """One nested record per exportable document, ready for :func:`render_invoices`.

    ``ids`` (a frame with ``doc_id``) limits the export to those documents,
    for example to export again the documents of one correction run. Every
    section is still built from the whole tables, so advances and corrected
    originals outside ``ids`` are found; only the per-document results are
    restricted, which Catalyst pushes towards the scans where it can.
    """
    if version not in (1, 2):
        raise ValueError(f"unknown form version {version}")
    v = version
    if pin_hubs:
        # Every section starts from these frames; writing them once for all exports of ``t`` keeps the plan short.
        t.write_once("documents", lambda: docs.documents(t))
        t.write_once("sellers", lambda: parties.sellers(t))
        # With these at hand, lines are chosen and coded where they are and move to their document once.
        t.write_once("stray_lines", lambda: docs.stray_lines(t), small=True)
        t.write_once("product_codes", lambda: gtu.product_codes(t), small=True)
        t.write_once("order_documents", lambda: lines.order_documents(t), small=True)
    if ids is not None:
        ids = bounded(written(ids.select("doc_id").distinct(), "chosen_documents"))  # asked for by every section
    d = (_only(docs.documents(t).select("doc_id", "source", "till_id", "issued_at", "is_net"), ids)
         .join(export_rejects(t, ids).select("doc_id"), "doc_id", "left_anti"))
    kinds = docs.classify_invoices(t).select("doc_id", "kind")

    ident = identity.invoice_identity(t, versions=(v,)).drop("version", "source")
    seller = parties.seller_block(parties.resolve_sellers(t), versions=(v,)).drop("version")
    seller = seller.select("till_id", *[F.col(c).alias(f"s_{c}") for c in seller.columns if c != "till_id"])
    regs = parties.seller_registries(parties.resolve_sellers(t))
    buyer = parties.buyer_identity(t, versions=(v,)).drop("version")
    buyer = buyer.select("doc_id", *[F.col(c).alias(f"b_{c}") for c in buyer.columns if c != "doc_id"])
    addr = parties.buyer_address(t).filter(F.col("version") == v).drop("version")
    addr = addr.select("doc_id", *[F.col(c).alias(f"a_{c}") for c in addr.columns if c != "doc_id"])
    buckets = vat.vat_buckets(vat.settled_rate_rows(t)).drop("source")
    notes_tax = identity.tax_annotations(t, cash_accounting, versions=(v,)).drop("version", "source")
    margin = notes.margin_scheme(t.doc_notes).drop("margin_id")
    corr = docs.correction_details(t, versions=(v,)).drop("version")
    marks = parties.transaction_markers(t)
    status = payments.payment_status(t)
    method = payments.payment_method(t).filter(F.col("version") == v).drop("version")
    account = payments.payment_account(t)

    descr = _sorted_list(notes.invoice_descriptions(t), "doc_id", ["position"],
                         F.struct(F.col("key").alias("Klucz"),
                                  F.col("value").alias("Wartosc")), "descriptions")
    refs = docs.advance_references(t).filter(F.col("version") == v)
    if v == 1:
        adv_el = F.col("reference")
    else:
        adv_el = F.struct(F.when(F.col("is_registered"), F.col("reference")).alias("NrKSeFFaZaliczkowej"),
                          F.when(~F.col("is_registered"), F.col("reference")).alias("NrFaZaliczkowej"))
    advances = _sorted_list(refs, "doc_id", ["advance_id"], adv_el, "advances")
    pl = lines.printed_invoice_lines(t, versions=(v,), ids=ids)
    line_el = F.struct(
        F.col("line_no").alias("NrWierszaFa"), F.col("name").alias("P_7"),
        *([F.col("product_id").cast("string").alias("Indeks")] if v == 2 else []),
        F.col("pkwiu").alias("PKWiU"),
        *([F.col("note").alias("DodatkoweInfo")] if v == 1 else []),
        F.col("unit").alias("P_8A"), F.col("quantity").alias("P_8B"),
        F.col("p_9a").alias("P_9A"), F.col("p_9b").alias("P_9B"), F.col("p_11").alias("P_11"),
        F.col("p_11a").alias("P_11A"), F.col("p_12").alias("P_12"),
        *([F.col("p_12_procedura").alias("P_12_Procedura")] if v == 1 else []),
        F.col("gtu").alias("GTU"))
    line_list = _sorted_list(pl, "doc_id", ["line_no"], line_el, "lines")
    ded = vat.advance_deductions(t)
    deductions = (_sorted_list(ded, "doc_id", ["advance_id"],
                               F.struct(F.col("amount").alias("Kwota"), F.col("reason").alias("Powod")),
                               "deductions")
                  .join(ded.groupBy("doc_id").agg(F.first("deductions_total").alias("deductions_total")), "doc_id"))
    terms = payments.payment_terms(t).filter(F.coalesce(F.col("due_date").cast("string"), F.col("form_name")).isNotNull())
    term_el = (F.struct(_date_text(F.col("due_date")).alias("TerminPlatnosci"),
                        F.col("form_name").alias("TerminPlatnosciOpis")) if v == 1 else
               F.struct(_date_text(F.col("due_date")).alias("Termin"),
                        F.col("form_name").alias("TerminOpis")))
    term_list = _sorted_list(terms.withColumn("pid", F.coalesce("payment_id", F.lit(0))), "doc_id", ["pid"],
                             term_el, "terms")
    orders = lines.advance_orders(t)
    order_el = F.struct(F.col("line_no").alias("NrWierszaZam"), F.col("name").alias("P_7Z"),
                        F.col("unit").alias("P_8AZ"), F.col("quantity").alias("P_8BZ"),
                        F.col("net_price").alias("P_9AZ"), F.col("net").alias("P_11NettoZ"),
                        F.col("vat").alias("P_11VatZ"), F.col("p_12").alias("P_12Z"))
    order_list = (_sorted_list(orders, "doc_id", ["line_no"], order_el, "order_lines")
                  .join(orders.groupBy("doc_id").agg(F.first("order_value").alias("order_value"),
                                                     F.first("line_count").alias("order_count")), "doc_id"))
    footers = _sorted_list(parties.footer_lines(t.companies, standing_footer), "till_id", ["position"],
                           F.struct(F.col("text").alias("StopkaFaktury")), "footers")

    sections = [kinds, ident, buyer, addr, buckets, notes_tax, margin, corr, marks, status, method, account,
                descr, advances, deductions, term_list, order_list]
    if v == 1:
        sections.append(vat.line_control_totals(t).select("doc_id", F.col("line_count").alias("ctl_count"),
                                                          F.col("lines_value").alias("ctl_value")))
    else:
        recipient = parties.recipient_party(t)
        sections.append(recipient.select(
            "doc_id", *[F.col(c).alias(f"r_{c}") for c in recipient.columns if c != "doc_id"]))
    per_doc = gather_by_document(t, [_only(f, ids) for f in sections])
    j = (d.join(seller, "till_id", "left").join(regs, "till_id", "left").join(footers, "till_id", "left")
         .join(per_doc, "doc_id", "left")
         # The lines, by far the largest section, are at their document already.
         .join(line_list, "doc_id", "left"))

    # Texts are cleaned where they enter the record, so dates and fixed texts need no look.
    j = j.select(*[clean_record(F.col(f.name), f.dataType).alias(f.name) for f in j.schema])
    record = _record_v1(j) if v == 1 else _record_v2(j)
    return j.select("doc_id", "source", month_start(F.col("issued_at")).alias("issue_month"), "kind",
                    record.alias("invoice"))


def _header(v: int) -> Column:
    return F.struct(
        F.struct(F.lit(f"FA ({v})").alias("_kodSystemowy"), F.lit(identity.SCHEMA_VERSION).alias("_wersjaSchemy"),
                 F.lit(identity.FORM_CODE).alias("_VALUE")).alias("KodFormularza"),
        F.lit(v).alias("WariantFormularza"),
        _ts_text(F.col("created_at")).alias("DataWytworzeniaFa"),
        F.col("system_info").alias("SystemInfo"))


def _totals() -> list[Column]:
    out = []
    for k in (1, 2, 3, 4):
        out += [F.col(f"p_13_{k}").alias(f"P_13_{k}"), F.col(f"p_14_{k}").alias(f"P_14_{k}")]
    return out + [F.col("p_15").alias("P_15")]


def _margin_fields() -> list[Column]:
    return [F.col("p_pmarzy_2").alias("P_PMarzy_2"), F.col("p_pmarzy_3_1").alias("P_PMarzy_3_1"),
            F.col("p_pmarzy_3_2").alias("P_PMarzy_3_2"), F.col("p_pmarzy_3_3").alias("P_PMarzy_3_3")]


def _settlement() -> Column:
    return F.when(F.size(F.coalesce("deductions", F.array())) > 0, F.struct(
        F.col("deductions").alias("Odliczenia"), F.col("deductions_total").alias("SumaOdliczen")))


def _record_common_top(v: int) -> list[Column]:
    return [F.lit(NAMESPACES[v]).alias("_xmlns"), F.lit(NS_EDT[v]).alias("_xmlns:edt"),
            F.lit(NS_XSI).alias("_xmlns:xsi"), _header(v).alias("Naglowek")]


def _record_v2(j: DataFrame) -> Column:
    pod1 = F.struct(
        F.struct(F.col("s_tax_id").alias("NIP"), F.col("s_name").alias("Nazwa")).alias("DaneIdentyfikacyjne"),
        F.struct(F.col("s_country_code").alias("KodKraju"), F.col("s_address_1").alias("AdresL1"),
                 F.col("s_address_2").alias("AdresL2")).alias("Adres"),
        opt(Email=F.col("s_email"), Telefon=F.col("s_phone")).alias("DaneKontaktowe"))
    pod2 = F.struct(
        opt(NIP=F.col("b_tax_id"), BrakID=F.col("b_no_id"), Nazwa=F.col("b_name")).alias("DaneIdentyfikacyjne"),
        opt(KodKraju=F.col("a_country_code"), AdresL1=F.col("a_address_1"),
            AdresL2=F.col("a_address_2")).alias("Adres"),
        opt(Email=F.col("b_email"), Telefon=F.col("b_phone")).alias("DaneKontaktowe"),
        F.col("b_customer_no").alias("NrKlienta"))
    pod3 = F.when(F.col("r_party_id").isNotNull(), F.struct(
        opt(NIP=F.col("r_tax_id"), BrakID=F.col("r_no_id"), Nazwa=F.col("r_name")).alias("DaneIdentyfikacyjne"),
        opt(KodKraju=F.col("r_country_code"), AdresL1=F.col("r_address_1"),
            AdresL2=F.col("r_address_2")).alias("Adres"),
        opt(Email=F.col("r_email"), Telefon=F.col("r_phone")).alias("DaneKontaktowe"),
        F.col("r_role").alias("Rola"), F.col("r_customer_no").alias("NrKlienta")))
    margin_yes = F.col("p_pmarzy").isNotNull()
    adnotacje = F.struct(
        F.col("p_16").alias("P_16"), F.col("p_17").alias("P_17"), F.col("p_18").alias("P_18"),
        F.col("p_18a").alias("P_18A"), F.struct(F.col("p_19n").alias("P_19N")).alias("Zwolnienie"),
        F.struct(F.col("p_22n").alias("P_22N")).alias("NoweSrodkiTransportu"), F.col("p_23").alias("P_23"),
        F.struct(F.col("p_pmarzy").alias("P_PMarzy"),
                 *[F.when(margin_yes, c) for c in _margin_fields()],
                 F.col("p_pmarzyn").alias("P_PMarzyN")).alias("PMarzy"))
    has_corr = F.col("reason").isNotNull()
    fa = F.struct(
        F.lit(identity.CURRENCY).alias("KodWaluty"), _date_text(F.col("issue_date")).alias("P_1"),
        F.col("issue_place").alias("P_1M"), F.col("doc_number").alias("P_2"),
        _date_text(F.col("sale_date")).alias("P_6"), *_totals(), adnotacje.alias("Adnotacje"),
        F.col("kind").alias("RodzajFaktury"),
        F.when(has_corr, F.col("reason")).alias("PrzyczynaKorekty"),
        F.when(has_corr, F.struct(
            _date_text(F.col("original_date")).alias("DataWystFaKorygowanej"),
            F.col("original_number").alias("NrFaKorygowanej"),
            F.col("registry_flag").alias("NrKSeF"),
            F.col("original_registry_number").alias("NrKSeFFaKorygowanej"))).alias("DaneFaKorygowanej"),
        F.col("fp").alias("FP"), F.col("tp").alias("TP"), F.col("descriptions").alias("DodatkowyOpis"),
        F.col("advances").alias("FakturaZaliczkowa"), F.col("lines").alias("FaWiersz"),
        _settlement().alias("Rozliczenie"),
        F.struct(F.when(F.col("paid"), F.lit(1)).alias("Zaplacono"),
                 F.when(F.col("paid"), _date_text(F.col("paid_on"))).alias("DataZaplaty"),
                 F.col("terms").alias("TerminPlatnosci"),
                 F.col("method").alias("FormaPlatnosci"), F.col("other_flag").alias("PlatnoscInna"),
                 F.col("other_name").alias("OpisPlatnosci"),
                 opt(NrRB=F.col("account"), NazwaBanku=F.col("bank_name")).alias("RachunekBankowy"))
        .alias("Platnosc"),
        F.when(F.col("order_lines").isNotNull(), F.struct(
            F.col("order_value").alias("WartoscZamowienia"),
            F.col("order_lines").alias("ZamowienieWiersz"))).alias("Zamowienie"))
    stopka = opt(Informacje=F.col("footers"), Rejestry=opt(REGON=F.col("regon"), BDO=F.col("bdo")))
    return F.struct(*_record_common_top(2), pod1.alias("Podmiot1"), pod2.alias("Podmiot2"),
                    pod3.alias("Podmiot3"), fa.alias("Fa"), stopka.alias("Stopka"))


def _record_v1(j: DataFrame) -> Column:
    pod1 = F.struct(
        F.struct(F.col("s_tax_id").alias("NIP"), F.col("s_name").alias("PelnaNazwa")).alias("DaneIdentyfikacyjne"),
        F.struct(F.struct(F.col("s_country_code").alias("KodKraju"), F.col("s_street").alias("Ulica"),
                          F.col("s_house_no").alias("NrDomu"), F.col("s_city").alias("Miejscowosc"),
                          F.col("s_postcode").alias("KodPocztowy")).alias("AdresPol")).alias("Adres"),
        F.col("s_email").alias("Email"), F.col("s_phone").alias("Telefon"))
    pod2 = F.struct(
        opt(BrakID=F.col("b_no_id"), NIP=F.col("b_tax_id"), PelnaNazwa=F.col("b_name")).alias("DaneIdentyfikacyjne"),
        F.when(F.col("a_country_code").isNotNull(), F.struct(F.struct(
            F.col("a_country_code").alias("KodKraju"), F.col("a_street").alias("Ulica"),
            F.col("a_house_no").alias("NrDomu"), F.col("a_city").alias("Miejscowosc"),
            F.col("a_postcode").alias("KodPocztowy")).alias("AdresPol"))).alias("Adres"),
        F.col("b_email").alias("Email"), F.col("b_phone").alias("Telefon"), F.col("b_customer_no").alias("NrKlienta"))
    adnotacje = F.struct(
        F.col("p_16").alias("P_16"), F.col("p_17").alias("P_17"), F.col("p_18").alias("P_18"),
        F.col("p_18a").alias("P_18A"), F.col("p_19").alias("P_19"), F.col("p_22").alias("P_22"),
        F.col("p_23").alias("P_23"), F.col("p_pmarzy").alias("P_PMarzy"), *_margin_fields())
    has_corr = F.col("reason").isNotNull()
    net_basis = F.col("is_net") == F.lit(True)
    fa_lines = F.when(F.col("ctl_count").isNotNull(), F.struct(
        F.col("ctl_count").alias("LiczbaWierszyFaktury"),
        F.when(net_basis, F.col("ctl_value")).alias("WartoscWierszyFaktury1"),
        F.when(~net_basis, F.col("ctl_value")).alias("WartoscWierszyFaktury2"),
        F.col("lines").alias("FaWiersz")))
    fa = F.struct(
        F.lit(identity.CURRENCY).alias("KodWaluty"), _date_text(F.col("issue_date")).alias("P_1"),
        F.col("issue_place").alias("P_1M"), F.col("doc_number").alias("P_2"),
        _date_text(F.col("sale_date")).alias("P_6"), *_totals(), adnotacje.alias("Adnotacje"),
        F.col("kind").alias("RodzajFaktury"),
        F.when(has_corr, F.col("reason")).alias("PrzyczynaKorekty"),
        F.col("correction_type").alias("TypKorekty"),
        F.when(has_corr, F.struct(
            _date_text(F.col("original_date")).alias("DataWystFaKorygowanej"),
            F.col("original_number").alias("NrFaKorygowanej"),
            F.col("original_registry_number").alias("NrKSeFFaKorygowanej"))).alias("DaneFaKorygowanej"),
        F.col("fp").alias("FP"), F.col("tp").alias("TP"), F.col("descriptions").alias("DodatkowyOpis"),
        F.col("advances").alias("NrFaZaliczkowej"), fa_lines.alias("FaWiersze"),
        _settlement().alias("Rozliczenie"),
        F.struct(F.when(F.col("paid"), F.lit(1)).alias("Zaplacono"),
                 F.when(F.col("paid"), _date_text(F.col("paid_on"))).alias("DataZaplaty"),
                 F.col("terms").alias("TerminyPlatnosci"),
                 F.col("method").alias("FormaPlatnosci"),
                 opt(NrRBPL=F.col("account"), NazwaBanku=F.col("bank_name")).alias("RachunekBankowy"))
        .alias("Platnosc"),
        F.when(F.col("order_lines").isNotNull(), F.struct(
            F.col("order_count").alias("LiczbaWierszyZamowienia"),
            F.col("order_value").alias("WartoscZamowienia"),
            F.col("order_lines").alias("ZamowienieWiersz"))).alias("Zamowienie"))
    stopka = opt(Informacje=F.col("footers"), Rejestry=opt(REGON=F.col("regon"), BDO=F.col("bdo")))
    return F.struct(*_record_common_top(1), pod1.alias("Podmiot1"), pod2.alias("Podmiot2"),
                    fa.alias("Fa"), stopka.alias("Stopka"))


def render_invoices(nested: DataFrame) -> DataFrame:
    """(doc_id, source, issue_month, kind, xml) from nested records."""
    xml = F.regexp_replace(F.to_xml(F.col("invoice"), XML_OPTIONS), "\\n$", "")
    return nested.select("doc_id", "source", "issue_month", "kind", xml.alias("xml"))
