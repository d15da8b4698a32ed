"""Fixed schemas and default vocabularies of the charge and metadata tables."""

from pyspark.sql import types as T

# The 19 text columns of the charges table, in table order.
CHARGE_COLUMNS = [
    "description",
    "code",
    "code_type",
    "modifiers",
    "setting",
    "drug_unit_of_measurement",
    "drug_type_of_measurement",
    "standard_charge_gross",
    "standard_charge_discounted_cash",
    "payer_name",
    "plan_name",
    "standard_charge_negotiated_dollar",
    "standard_charge_negotiated_percentage",
    "standard_charge_negotiated_algorithm",
    "estimated_amount",
    "standard_charge_methodology",
    "standard_charge_min",
    "standard_charge_max",
    "source_file",
]

CHARGE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CHARGE_COLUMNS])

# The seven amount columns that lose ',' and '%'.
AMOUNT_COLUMNS = [
    "standard_charge_gross",
    "standard_charge_discounted_cash",
    "standard_charge_negotiated_dollar",
    "standard_charge_negotiated_percentage",
    "estimated_amount",
    "standard_charge_min",
    "standard_charge_max",
]

# The eight columns whose name contains 'standard_charge'; a row is priced when one is filled.
PRICE_COLUMNS = [c for c in CHARGE_COLUMNS if "standard_charge" in c]

# Measures that a wide file scopes to a payer label ('<measure> : <label>').
PAYER_MEASURES = [
    "standard_charge_negotiated_dollar",
    "standard_charge_negotiated_percentage",
    "standard_charge_negotiated_algorithm",
    "standard_charge_methodology",
    "estimated_amount",
]

# Hospital metadata fields, in table order, plus the link column.
META_FIELDS = [
    "hospital_name",
    "last_updated_on",
    "version",
    "hospital_location",
    "hospital_address",
    "license_number",
]
META_COLUMNS = META_FIELDS + ["source_file"]

# Null-like tokens that become NULL before trimming, compared with case (pandas' default NA values).
NA_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "n/a", "null",
]
# Null-like words that become NULL after trimming, compared without case.
NULL_WORDS = ["nan", "none"]

# Validation vocabularies: preamble keys and tabular header hints, compared trimmed and lower-cased.
VALIDATION_META_KEYS = [
    "hospital_name", "last_updated_on", "version", "hospital_location",
    "hospital_address", "license_number", "license_number|fl",
]
VALIDATION_TABULAR_HINTS = [
    "description", "code", "code|1", "standard_charge|gross", "payer_name", "plan_name", "setting",
]

# Header-row detection: column names a charge header is expected to have.
HEADER_EXPECTED_KEYS = [
    "description", "setting", "modifiers", "drug_unit_of_measurement", "drug_type_of_measurement",
    "standard_charge_gross", "standard_charge_discounted_cash", "standard_charge_min",
    "standard_charge_max", "standard_charge_negotiated_dollar",
    "standard_charge_negotiated_percentage", "standard_charge_negotiated_algorithm",
    "estimated_amount", "standard_charge_methodology", "code", "code_type",
]

# Fixed (unscoped) standard charge measures renamed from 'standard_charge|X'.
FIXED_CHARGE_FIELDS = ["gross", "discounted_cash", "min", "max"]
# Payer-scoped standard charge fields: 'standard_charge|payer|plan|X'.
SCOPED_CHARGE_FIELDS = ["negotiated_dollar", "negotiated_percentage", "negotiated_algorithm", "methodology"]

# Classifier: the canonical names of a single-payer, multi-code (tall) file.
TALL_HEADERS = [
    "description", "code_1", "code_1_type", "modifiers", "setting",
    "drug_unit_of_measurement", "drug_type_of_measurement", "standard_charge_gross",
    "standard_charge_discounted_cash", "payer_name", "plan_name",
    "standard_charge_negotiated_dollar", "standard_charge_negotiated_percentage",
    "standard_charge_negotiated_algorithm", "estimated_amount", "standard_charge_methodology",
    "standard_charge_min", "standard_charge_max", "additional_generic_notes",
]
# Classifier: the canonical names of the shorter long layout.
LONG_HEADERS = [
    "description", "code_1", "code_1_type", "modifiers", "payer_name", "plan_name",
    "standard_charge_negotiated_dollar", "standard_charge_negotiated_percentage",
    "standard_charge_negotiated_algorithm", "estimated_amount", "standard_charge_methodology",
    "standard_charge_min", "standard_charge_max",
]
# Classifier: the canonical header universe for fuzzy mapping.
CANONICAL_HEADERS = TALL_HEADERS + ["code_2", "code_2_type", "billing_class"]

# Watch list of CPT codes for the payer export.
WATCHLIST_CODES = ["20600", "20605", "20610", "20611", "26055", "27130", "27477", "29826", "29827", "29881"]

# Stop words dropped from payer names before matching.
PAYER_STOP_WORDS = [
    "inc", "llc", "corp", "co", "company", "insurance", "ins", "health", "healthcare",
    "plan", "plans", "the", "of", "services",
]

RECORD_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("record_no", T.LongType(), True),
    T.StructField("kept_no", T.LongType(), True),
    T.StructField("cells", T.ArrayType(T.StringType(), True), True),
    T.StructField("width", T.IntegerType(), True),
])
