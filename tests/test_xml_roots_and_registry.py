"""Roots of XML texts in every allowed form, a kept registry, neighbours in order, and export of unclean texts."""

from __future__ import annotations

import datetime as dt
import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from invoiceflow.operators import render, shred
from invoiceflow.operators.sequence import previous_value
from invoiceflow.plans import jobs
from invoiceflow.session import job_output_dir
from invoiceflow.sources.payloads import NS_V2, parse_invoices
from invoiceflow.sources.tables import Tables

DOCUMENT = "<{p}Dokument><{p}NumerFaktury>F1</{p}NumerFaktury></{p}Dokument>"


def test_invoice_root_and_second_due_date(spark):
    """The invoice is made up for the test: prefixed root, and only the second term has a date."""
    text = (f'<!-- c --><n:Faktura xmlns:n="{NS_V2}"><n:Podmiot1><n:DaneIdentyfikacyjne><n:NIP>1</n:NIP></n:DaneIdentyfikacyjne>'
            "<n:Adres><n:AdresL1>x</n:AdresL1></n:Adres></n:Podmiot1><n:Fa><n:Platnosc><n:TerminPlatnosci><n:TerminOpis>soon</n:TerminOpis>"
            "</n:TerminPlatnosci><n:TerminPlatnosci><n:Termin>2024-05-06</n:Termin></n:TerminPlatnosci></n:Platnosc></n:Fa></n:Faktura>")
    parsed = parse_invoices(spark.createDataFrame([(1, text), (2, text + "<x/>")], "message_id long, xml string"))
    assert {r.message_id: (r.version, r.doc is None) for r in parsed.collect()} == {1: (2, False), 2: (2, True)}
    assert str(shred.suppliers(parsed.where("message_id = 1")).first()["due_date"]) == "2024-05-06"


def test_previous_value_equals_lag(spark):
    from pyspark.sql import Window

    rows = spark.range(200_000, numPartitions=8).select((F.col("id") % 3).alias("k"), F.hash("id").alias("o"), "id")
    found = previous_value(rows, ["k"], [F.col("o"), F.col("id")], "id", "before")
    want = rows.withColumn("before", F.lag("id").over(Window.partitionBy("k").orderBy("o", "id")))
    assert found.select("id", "before").exceptAll(want.select("id", "before")).isEmpty()


@pytest.mark.parametrize("version", [1, 2])
def test_control_characters_do_not_stop_the_export(spark, data_root, version):
    """Every text of parties and headers gets a control character, made up for the test."""
    folder = os.path.join(data_root, "sf0.001")
    t = Tables(spark, folder)
    dirty = {"email", "phone", "tax_id", "customer_no", "postcode", "account", "name1", "city", "contact"}
    t = t.with_table("parties", t.parties.withColumns({c: F.concat(F.col(c), F.lit("\x01")) for c in dirty}))
    xml = [r.xml for r in render.render_invoices(render.nest_invoices(t, version)).select("xml").collect()]
    assert len(xml) == render.render_invoices(render.nest_invoices(Tables(spark, folder), version)).count()
    assert all("\x01" not in x and ET.fromstring(x) is not None for x in xml)
