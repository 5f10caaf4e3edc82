"""Declared schemas of the input tables and a lazy loader over a folder of
Parquet files (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from invoiceflow.session import bounded, written

MONEY = "decimal(19,2)"
#: Document lines that one task handles with all that is printed beside them.
LINES_AT_ONCE = 200_000

SCHEMAS: dict[str, str] = {
    "bo_headers": (
        "doc_id bigint, till_id int, doc_type string, doc_number string, issued_at timestamp_ntz, "
        "sold_at timestamp_ntz, due_at timestamp_ntz, payment_form_id int, description string, "
        f"corrects_id bigint, total {MONEY}, buyer_tax_id string, buyer_id string, recipient_id string, "
        "is_net boolean, is_simplified boolean, is_advance boolean, is_margin boolean, "
        "registry_number string, advances array<struct<advance_id: bigint, description: string>>, "
        "payments array<struct<payment_id: bigint, payment_form_id: int>>"
    ),
    "pos_register": (
        "doc_id bigint, till_id int, link_no bigint, type_code string, doc_number string, "
        "issued_text string, sold_text string, due_text string, payment_form_id int, comment string, "
        f"corrects_link_no bigint, total {MONEY}, buyer_tax_id string, buyer_id string, "
        "recipient_id string, registry_number string"
    ),
    "doc_lines": (
        "doc_id bigint, source string, line_no int, position int, product_id int, name string, "
        "unit string, quantity decimal(19,5), vat_id int, vat_rate decimal(9,2), vat_symbol string, "
        f"is_net boolean, net_price {MONEY}, gross_price {MONEY}, net {MONEY}, gross {MONEY}, "
        f"vat {MONEY}, pkwiu string, note string"
    ),
    "parties": (
        "party_id string, name1 string, name2 string, tax_id string, eu_tax_id string, regon string, "
        "contact string, street string, house_no string, flat_no string, city string, "
        "post_office string, postcode string, country_code string, email string, phone string, "
        "account string, customer_no string, is_related boolean, "
        "tax_ids struct<mask: int, eu_prefix: string, eu_id: string, domestic_id: string, searched_id: string>"
    ),
    "companies": (
        "company_id int, party_id string, is_deleted boolean, name1 string, name2 string, "
        "name3 string, city string, street string, account string, tax_id string, eu_tax_id string, "
        "phone string, issue_place string, footer string, bank_name string, till_ids array<int>"
    ),
    "products": (
        "product_id int, name string, unit string, vat_id int, vat_rate decimal(9,2), precision int, "
        "group_id int, kind int, is_stocked boolean, is_recipe boolean, is_blocked boolean"
    ),
    "gtu_rules": "rule_id int, product_id int, group_id int, code string",
    "product_mappings": (
        "mapping_id int, party_id string, item_name string, item_unit string, product_id int, "
        "factor decimal(12,4), warehouse_id int"
    ),
    "payment_forms": "payment_form_id int, name string, kind int",
    "doc_notes": "note_id bigint, doc_id bigint, key string, value string",
    "messages": "message_id bigint, ts timestamp, type string, response string",
    "receipts": "message_id bigint, ts timestamp, payload_base64 string",
    "export_log": "log_id bigint, doc_id bigint, form_version int, exported_at timestamp_ntz",
    "settings": f"setting_id bigint, name string, text_value string, number_value {MONEY}, long_text string",
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables of one data folder.

    ``Tables(spark, path).bo_headers`` reads ``path/bo_headers.parquet`` with
    its declared schema. Frames can be replaced (for example by a stream or a
    test frame) with :meth:`with_table`.
    """

    def __init__(self, spark: SparkSession, base: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._derived: dict[str, DataFrame] = {}
        self._written: set[str] = set()
        self._line_count: int | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.base is None:
                raise KeyError(f"table {name} has no frame and no folder")
            frames[name] = read_table(self.spark, self.base, name)
        return frames[name]

    def derived(self, name: str, build) -> DataFrame:
        """A frame derived from the tables, built once per ``Tables`` and then shared."""
        if name not in self._derived:
            self._derived[name] = build()
        return self._derived[name]

    def write_once(self, name: str, build, small: bool = False) -> None:
        """Replace a derived frame by its written copy, unless that was done before; a ``small`` one is broadcast to joins if it can be."""
        if name not in self._written:
            rows = written(build(), name)
            self._derived[name] = bounded(rows) if small else rows
            self._written.add(name)

    def is_written(self, name: str) -> bool:
        """Whether :meth:`write_once` has written the derived frame."""
        return name in self._written

    def by_document(self, rows: DataFrame) -> DataFrame:
        """``rows`` dealt out by ``doc_id``, to a set number of tasks once there are more lines than all cores take at once.

        So no task grows with the tables until it has to spill.
        """
        if self._line_count is None:
            self._line_count = self.doc_lines.count()
        tasks = self._line_count // LINES_AT_ONCE + 1
        if tasks <= self.spark.sparkContext.defaultParallelism:
            return rows.repartition("doc_id")
        # Joins deal rows out anew if they come in fewer parts than usual.
        return rows.repartition(max(tasks, int(self.spark.conf.get("spark.sql.shuffle.partitions"))), "doc_id")

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.base, frames)
