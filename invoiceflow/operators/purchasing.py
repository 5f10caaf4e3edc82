"""What imported purchase invoices tell finance and purchasing: margins at the
last known purchase price, purchase VAT, the stock balance of each day and
newer master data of suppliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invoiceflow.functions.dates import month_start, parse_iso_date
from invoiceflow.functions.text import join_nonblank, not_blank, null_if_blank, strip_id
from invoiceflow.operators.documents import documents, own_lines
from invoiceflow.operators.shred import delivery_lines, first_deliveries
from invoiceflow.operators.vat import group_vat
from invoiceflow.sources.tables import Tables

MONEY, QUANTITY = "decimal(19,2)", "decimal(19,5)"


def rate_number(label: Column) -> Column:
    """The number in a VAT label such as ``23%``; NULL for labels without one."""
    return F.regexp_extract(label, r"^(-?[0-9]+(?:\.[0-9]+)?)%$", 1).try_cast("decimal(7,2)")


def sold_lines(t: Tables) -> DataFrame:
    """Lines of all documents that are not advances, with the document's issue and sale times."""
    kept = documents(t).filter(~F.coalesce("is_advance", F.lit(False))).select("doc_id", "source", "issued_at", "sold_at")
    return own_lines(t).select("doc_id", "source", "product_id", "quantity", "net").join(kept, ["doc_id", "source"])


def purchase_costs(lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """(product_id, day, cost): net cost of one unit by the last purchase of each day on which a product was bought."""
    rate = F.coalesce(rate_number(F.col("vat_label")), F.lit(0))
    net = F.when(F.col("is_net"), F.col("price") / F.col("factor")).otherwise(F.col("price") * 100 / ((rate + 100) * F.col("factor")))
    bought = (lines.filter(F.col("is_matched") & F.col("price").isNotNull() & (F.col("factor") > 0))
              .join(suppliers.filter(F.col("invoice_date").isNotNull()).select("message_id", F.col("invoice_date").alias("day")), "message_id"))
    last = F.max(F.struct("message_id", "position", F.round(net, 4).cast("decimal(19,4)").alias("cost")))
    return bought.groupBy("product_id", "day").agg(last.alias("last")).select("product_id", "day", "last.cost")


def cost_on_days(days: DataFrame, costs: DataFrame) -> DataFrame:
    """``days`` (product_id, day; all different) with the cost known on each: that of the same day or of the last one before.

    A product has at most one row for each day of the calendar on either side,
    however many lines it is sold on, so no product makes a long task.
    """
    both = (days.select("product_id", "day", F.lit(True).alias("asked")).unionByName(costs, allowMissingColumns=True)
            .groupBy("product_id", "day").agg(F.max("asked").alias("asked"), F.max("cost").alias("cost")))
    known = F.last("cost", ignorenulls=True).over(Window.partitionBy("product_id").orderBy("day"))
    return both.withColumn("cost", known).filter("asked").drop("asked")


def product_margin_monthly(t: Tables, lines: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Monthly sales value of each product less its cost at the last purchase price known on the day of sale.

    Lines sold before the first purchase count in ``uncosted_net`` and have no margin.
    """
    sold = sold_lines(t).filter(F.col("issued_at").isNotNull()).withColumn("day", F.to_date("issued_at"))
    costs = cost_on_days(sold.select("product_id", "day").distinct(), purchase_costs(lines, suppliers))
    line_cost = F.round(F.col("quantity") * F.col("cost"), 2)

    def total(c: Column, kind: str = MONEY) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast(kind)

    sums = (sold.join(costs, ["product_id", "day"])
            .groupBy("product_id", month_start(F.col("day")).alias("month"))
            .agg(total(F.col("quantity"), QUANTITY).alias("quantity"), total(F.col("net")).alias("net"),
                 total(F.when(F.col("cost").isNull(), F.col("net"))).alias("uncosted_net"), total(line_cost).alias("cost")))
    return sums.withColumn("margin", (F.col("net") - F.col("uncosted_net") - F.col("cost")).cast(MONEY))


def vat_purchase_register(accepted: DataFrame, companies: DataFrame) -> DataFrame:
    """Purchase VAT for each own company, month and rate; an invoice received again counts once.

    VAT is computed from the summed values of each invoice, basis and rate, and rounded there.
    """
    buyer = F.get(F.get(F.col("doc.Podmiot2")["DaneIdentyfikacyjne"], 0)["NIP"], 0)
    date = F.get(F.get(F.col("doc.Fa"), 0)["P_6"], 0)
    kept = first_deliveries(accepted)
    heads = kept.select("message_id", strip_id(buyer).alias("tax_id"), month_start(parse_iso_date(date)).alias("month"))
    own = (companies.filter(~F.col("is_deleted")).groupBy(strip_id(F.col("tax_id")).alias("tax_id")).agg(F.min("company_id").alias("company_id"))
           .filter(F.col("tax_id") != ""))
    bases = (delivery_lines(kept, with_basis=True).groupBy("message_id", "is_gross", "vat_label")
             .agg(F.coalesce(F.sum("value"), F.lit(0)).cast(MONEY).alias("base")))
    vat = F.coalesce(group_vat(F.col("base"), rate_number(F.col("vat_label")), ~F.col("is_gross")), F.lit(0)).cast(MONEY)
    sums = (bases.withColumn("vat", vat).join(heads, "message_id").join(own, "tax_id", "left")
            .groupBy("company_id", "month", "vat_label")
            .agg(F.countDistinct("message_id").alias("invoices"),
                 F.sum(F.col("base") - F.when(F.col("is_gross"), F.col("vat")).otherwise(0)).cast(MONEY).alias("net"),
                 F.sum("vat").cast(MONEY).alias("vat")))
    return sums.withColumn("gross", (F.col("net") + F.col("vat")).cast(MONEY))


def stock_ledger_daily(t: Tables, lines: DataFrame, accepted: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each catalog product gained and lost on each day, and the balance since the first; days without a date come first."""
    dates = first_deliveries(accepted).select("message_id", parse_iso_date(F.get(F.get(F.col("doc.Fa"), 0)["P_6"], 0)).alias("day"))
    zero = F.lit(0).cast(QUANTITY)
    received = (lines.filter("is_matched").join(dates, "message_id")
                .select("product_id", "day", F.round(F.col("quantity") * F.col("factor"), 5).alias("received"), zero.alias("issued")))
    issued = sold_lines(t).select("product_id", F.to_date("sold_at").alias("day"), zero.alias("received"), F.col("quantity").alias("issued"))
    days = (received.unionByName(issued).join(catalog.select("product_id"), "product_id", "left_semi")
            .groupBy("product_id", "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(QUANTITY).alias(c) for c in ("received", "issued")]))
    # A product has at most one row for each day here.
    until = Window.partitionBy("product_id").orderBy(F.col("day").asc_nulls_first())
    return days.withColumn("balance", F.sum(F.col("received") - F.col("issued")).over(until).cast(QUANTITY))


def supplier_master_updates(suppliers: DataFrame, parties: DataFrame) -> DataFrame:
    """Details of suppliers that the latest purchase invoices give otherwise than the counterparty table.

    For each field the last value that is not blank counts. One aggregation
    finds them, combined within each task first, so a supplier with most of
    the invoices makes no long task.
    """
    named = suppliers.withColumn("tax_id", strip_id(F.col("tax_id"))).filter(F.col("tax_id") != "")
    fields = {"name": "full_name", "email": "email", "phone": "phone", "postcode": "postcode"}
    latest = named.groupBy("tax_id").agg(*[
        F.max(F.when(not_blank(F.col(c)), F.struct("invoice_date", "message_id", F.trim(c).alias("value")))).alias(field)
        for field, c in fields.items()])
    old = {"name": join_nonblank(F.col("name1"), F.col("name2")), **{c: F.col(c) for c in ("email", "phone", "postcode")}}
    known = (parties.groupBy(strip_id(F.col("tax_id")).alias("tax_id"))
             .agg(F.min(F.struct("party_id", *[F.trim(null_if_blank(c)).alias(f"old_{field}") for field, c in old.items()])).alias("p")))
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"p.old_{f}").alias("old_value"), F.col(f"{f}.value").alias("new_value"))
                                for f in fields]))
    return (latest.join(known, "tax_id", "left").select("tax_id", "p.party_id", pairs.alias("c")).select("tax_id", "c.field", "party_id", "c.old_value", "c.new_value")
            .filter(F.col("new_value").isNotNull() & ~F.lower("new_value").eqNullSafe(F.lower("old_value"))))
