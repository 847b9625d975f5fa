"""Column names, fixed vocabularies and explicit schemas of the case-report tables.

Everything here is data, not logic: the raw columns of an inbound case-report
sheet, the columns the analysis reads, the missing-value markers a sheet reader
turns into nulls, and the evidence keys a report section may ask for.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty raw text columns of a case-report sheet row, in sheet order.
RAW_TEXT_COLUMNS = [
    "safetyreportid",
    "safetyreportversion",
    "receivedate",
    "receiptdate",
    "serious",
    "patient_patientonsetage",
    "patient_patientonsetageunit",
    "patient_patientsex",
    "occurcountry",
    "patient_reaction_reactionmeddrapt",
    "patient_reaction_reactionoutcome",
    "seriousnessdeath",
    "seriousnesslifethreatening",
    "seriousnesshospitalization",
    "seriousnessdisabling",
    "seriousnesscongenitalanomali",
    "seriousnessother",
    "patient_drug_medicinalproduct",
    "companynumb",
    "case_narrative",
]

# The six seriousness criteria, in report order.
SERIOUSNESS_CRITERIA = [
    "seriousnessdeath",
    "seriousnesslifethreatening",
    "seriousnesshospitalization",
    "seriousnessdisabling",
    "seriousnesscongenitalanomali",
    "seriousnessother",
]

# The fourteen columns the analysis reads; the others are carried along untouched.
ANALYSED_COLUMNS = [
    "safetyreportid",
    "receivedate",
    "serious",
    "patient_patientonsetage",
    "patient_patientsex",
    "occurcountry",
    "patient_reaction_reactionmeddrapt",
    "patient_reaction_reactionoutcome",
] + SERIOUSNESS_CRITERIA

# Cell texts that a spreadsheet reader treats as a missing value (exact match,
# case and spaces significant). These are the default NA strings of pandas'
# spreadsheet and CSV readers.
MISSING_MARKERS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Age bands: label, exclusive lower bound, inclusive upper bound (years).
AGE_BANDS = [
    ("0-17", 0.0, 17.0),
    ("18-64", 17.0, 64.0),
    ("65+", 64.0, 120.0),
]

# Evidence keys a report section may name, in packet-builder order, and the
# facts-table metrics each one draws on.
EVIDENCE_KEY_METRICS = [
    ("reporting_period", ["reporting_period"]),
    ("case_volume", ["case_volume"]),
    ("demographics", ["age_groups", "sex", "top_countries"]),
    ("top_reactions", ["top_reactions"]),
    ("top_serious_reactions", ["top_serious_reactions"]),
    ("outcomes", ["outcomes"]),
    ("serious_cases_count", ["case_volume"]),
    ("serious_criteria", ["serious_criteria"]),
]
KNOWN_EVIDENCE_KEYS = [key for key, _ in EVIDENCE_KEY_METRICS]

# Warning text a packet carries for a key that matches no fact.
UNKNOWN_KEY_WARNING = "Warning: Key %s not found in deterministic analyzer."

# Placeholder text of a failed generation call.
GENERATION_ERROR_FORMAT = "[Error generating content: %s]"

# How many labels the report packets keep for ranked lists.
REPORT_TOP_K = 5

# Number tokens in generated text: up to three digits, optional thousands
# groups, optional fraction, whole-word (Unicode word boundaries and digits).
DEFAULT_NUMBER_PATTERN = r"(?U)\b\d{1,3}(?:,\d{3})*(?:\.\d+)?\b"
# Stricter variant that also accepts plain runs of four or more digits.
STRICT_NUMBER_PATTERN = r"(?U)\b(?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d+)?\b"

ICSR_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("row_pos", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS]
)

SOURCE_FILES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("sheet_name", T.StringType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
    ]
)

SAFETY_DATASETS_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
        T.StructField("marketing_holder", T.StringType()),
        T.StructField("report_ids", T.ArrayType(T.StringType())),
    ]
)

REPORT_SECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("report_id", T.StringType()),
        T.StructField("report_title", T.StringType()),
        T.StructField("system_prompt", T.StringType()),
        T.StructField("section_ord", T.IntegerType()),
        T.StructField("section_id", T.StringType()),
        T.StructField("section_title", T.StringType()),
        T.StructField("evidence_keys", T.ArrayType(T.StringType())),
        T.StructField("instructions", T.StringType()),
    ]
)

SECTION_DRAFTS_SCHEMA = T.StructType(
    [
        T.StructField("draft_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("report_id", T.StringType()),
        T.StructField("section_id", T.StringType()),
        T.StructField("generated_at", T.TimestampType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("evidence_json", T.StringType()),
        T.StructField("generated_text", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

# Undecoded inbound files: CSV exports and workbooks.
INBOUND_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("bytes", T.BinaryType()),
    ]
)

TABLE_SCHEMAS = {
    "csv_exports": INBOUND_FILES_SCHEMA,
    "workbooks": INBOUND_FILES_SCHEMA,
    "icsr_rows": ICSR_ROWS_SCHEMA,
    "source_files": SOURCE_FILES_SCHEMA,
    "safety_datasets": SAFETY_DATASETS_SCHEMA,
    "report_sections": REPORT_SECTIONS_SCHEMA,
    "section_drafts": SECTION_DRAFTS_SCHEMA,
}

# Schema of the graded audit table.
AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("draft_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("dataset_id", T.StringType()),
        T.StructField("report_id", T.StringType()),
        T.StructField("section_id", T.StringType()),
        T.StructField("generated_at", T.TimestampType()),
        T.StructField("evidence_json", T.StringType()),
        T.StructField("generated_text", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("is_grounded", T.BooleanType()),
        T.StructField("text_numbers_found", T.ArrayType(T.StringType())),
        T.StructField("evidence_numbers_found", T.ArrayType(T.StringType())),
        T.StructField("unsupported_numbers", T.ArrayType(T.StringType())),
    ]
)
