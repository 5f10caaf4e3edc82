"""Invoice payloads from the service log: envelopes, root namespaces, and
parsing with one fixed schema that covers both form versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoiceflow.functions.xml import ends_with_root, root_name_and_namespace, root_onwards

INVOICE_BODY = "InvoiceBody"
NS_V1 = "http://crd.gov.pl/wzor/2021/11/29/11089/"
NS_V2 = "http://crd.gov.pl/wzor/2023/06/29/12648/"
MARK_V1 = "2021/11/29/11089"
MARK_V2 = "2023/06/29/12648"

XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false", "ignoreNamespace": "true",
               "columnNameOfCorruptRecord": "_corrupt_record"}

ENVELOPE_SCHEMA = "response STRING, _corrupt_record STRING"

_LINE = ("struct<NrWierszaFa: string, P_7: string, P_8A: string, P_8B: string, P_9A: string, "
         "P_9B: string, P_11: string, P_11A: string, P_12: string>")
_S = "array<string>"
# Only the elements the readers use; repeated scalars are arrays so the first one wins.
INVOICE_SCHEMA = (
    "Podmiot1 struct<"
    f"DaneIdentyfikacyjne: array<struct<NIP: {_S}, PelnaNazwa: {_S}, NazwaHandlowa: {_S}, "
    f"ImiePierwsze: {_S}, Nazwisko: {_S}, Nazwa: {_S}>>, "
    f"Adres: array<struct<KodKraju: {_S}, AdresL1: {_S}, AdresL2: {_S}, "
    f"AdresPol: array<struct<KodKraju: {_S}, Ulica: {_S}, NrDomu: {_S}, NrLokalu: {_S}, "
    f"Miejscowosc: {_S}, KodPocztowy: {_S}>>>>, "
    f"Email: {_S}, Telefon: {_S}, "
    f"DaneKontaktowe: array<struct<Email: {_S}, Telefon: {_S}>>>, "
    f"Podmiot2 struct<DaneIdentyfikacyjne: array<struct<NIP: {_S}>>>, "
    f"Fa array<struct<P_2: {_S}, P_6: {_S}, "
    f"FaWiersz: array<{_LINE}>, FaWiersze: struct<FaWiersz: array<{_LINE}>>, "
    f"Platnosc: array<struct<TerminyPlatnosci: array<struct<TerminPlatnosci: {_S}>>, "
    f"TerminPlatnosci: array<struct<Termin: {_S}>>>>>>, "
    "_corrupt_record STRING"
)

_DECLARATION = r"^<\?xml[^>]*\?>\s*"


def strip_declaration(text: Column) -> Column:
    return F.regexp_replace(text, _DECLARATION, "")


def form_version(namespace: Column) -> Column:
    return (F.when(namespace.contains(MARK_V1), F.lit(1))
            .when(namespace.contains(MARK_V2), F.lit(2)))


def unwrap_invoice_payloads(messages: DataFrame) -> DataFrame:
    """(message_id, ts, xml) of every invoice body; xml NULL when the envelope is malformed."""
    env = F.from_xml(F.col("response"), ENVELOPE_SCHEMA, XML_OPTIONS)
    return (messages.filter(F.col("type") == INVOICE_BODY)
            .select("message_id", "ts", env.alias("env"))
            .select("message_id", "ts",
                    F.when(F.col("env._corrupt_record").isNull(),
                           strip_declaration(F.col("env.response"))).alias("xml")))


def parse_invoices(payloads: DataFrame) -> DataFrame:
    """Adds namespace, version and the parsed document ``doc`` (NULL fields when malformed)."""
    doc = F.when(ends_with_root(F.col("xml")), F.from_xml(root_onwards(F.col("xml")), INVOICE_SCHEMA, XML_OPTIONS))
    _, ns = root_name_and_namespace(F.col("xml"))
    # explode(array(...)) keeps one parse per row even when several fields are read.
    return (payloads.select("*", ns.alias("namespace"))
            .select("*", form_version(F.col("namespace")).alias("version"),
                    F.explode(F.array(doc)).alias("doc")))
