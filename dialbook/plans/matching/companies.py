"""Entity resolution for free-text company names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialbook.functions.text import normalized_words, spelling_key
from dialbook.operators.components import find_roots
from dialbook.operators.edit_distance import find_one_edit_pairs
from dialbook.operators.joins import join_lookup
from dialbook.sources.tables import read_table, write_table
from dialbook.workspace import output_root, stage

# Legal form suffixes of company names, lowercased and without periods.
LEGAL_FORMS = (
    "ag",
    "bv",
    "gmbh",
    "inc",
    "llc",
    "ltd",
    "nv",
    "plc",
    "sa",
    "sarl",
    "spa",
    "vof",
)

# In shorter names, a single edit is more likely to indicate a different company than a typo.
MIN_FUZZY_MATCH_LENGTH = 6
# A typo has at most STRAY_SALES sales, or is at least RARER_BY times rarer than the correct name.
STRAY_SALES, RARER_BY = 2, 4


def spelling_pairs(sales: DataFrame) -> DataFrame:
    """Find pairs of company keys at edit distance 1, with the sale count of each."""
    keys = stage(
        sales.groupBy("company")
        .count()
        .groupBy(spelling_key(F.col("company")).alias("key"))
        .agg(F.sum("count").alias("sales"))
    )
    return find_one_edit_pairs(keys.filter("key != ''"), "key").selectExpr(
        "one.key AS company_key",
        "other.key AS other_key",
        "one.sales AS sale_count",
        "other.sales AS other_sale_count",
    )


def resolve_spellings(sales: DataFrame) -> DataFrame:
    """Map each company spelling to a ``company_id``, along with its sale count and country.

    Spellings normalize to the same name if they differ only in case, accents, punctuation, spaces
    or bracketed notes. A rare name is treated as a typo of a more frequent one at edit distance 1
    unless their digits, legal form or country conflict. Each typo links only to its most frequent
    match, so it can't merge two real companies. The id is a hash of the resulting canonical name.
    """
    spellings = stage(_aggregate_spellings(sales)).filter("name != ''")
    names = stage(
        spellings.groupBy("name").agg(
            F.sum("sales").alias("sales"),
            F.max("legal_form").alias("legal_form"),
            normalized_words(_weighted_mode("country")).alias("country"),
        )
    )
    corrections = find_roots(_find_typos(names)).toDF("name", "meant")
    company_id = F.md5(F.coalesce("meant", "name")).alias("company_id")
    corrected = join_lookup(spellings, corrections, ["name"], "left")
    return corrected.select("company", "name", "country", "sales", company_id)


def master_records(spellings: DataFrame) -> DataFrame:
    """Build one golden record per company from the output of :func:`resolve_spellings`.

    The most frequent spelling is used as the company name.
    """
    return spellings.groupBy("company_id").agg(
        F.trim(_weighted_mode("company")).alias("golden_name"),
        F.trim(_weighted_mode("country")).alias("golden_country"),
        F.count("*").alias("spellings"),
        F.sum("sales").alias("company_sales"),
    )


def _weighted_mode(column: str) -> Column:
    """Aggregate to the non-null value with the most ``sales``, preferring the shortest on ties."""
    value = F.col(column)
    return F.max(F.when(value.isNotNull(), F.struct("sales", -F.length(value), value)))[
        column
    ]


def _aggregate_spellings(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy("company", "country")
        .agg(F.count("*").alias("sales"))
        .groupBy("company")
        .agg(_weighted_mode("country").alias("country"), F.sum("sales").alias("sales"))
        .withColumn("words", normalized_words(F.col("company")))
        .withColumn(
            "legal_form", F.regexp_extract("words", f" ({'|'.join(LEGAL_FORMS)})$", 1)
        )
        .withColumn("name", F.replace("words", F.lit(" ")))
        .drop("words")
    )


def _find_typos(names: DataFrame) -> DataFrame:
    """Map each likely misspelled name to its correction."""
    pairs = find_one_edit_pairs(names, "name").selectExpr(
        "if(one.sales < other.sales, one, other) AS rare",
        "if(one.sales < other.sales, other, one) AS common",
    )
    digits = [
        F.regexp_replace(name, r"\D", "") for name in ("rare.name", "common.name")
    ]
    return (
        pairs.filter(
            f"length(common.name) - length(common.legal_form) >= {MIN_FUZZY_MATCH_LENGTH}"
        )
        .filter(f"rare.sales <= greatest({STRAY_SALES}, common.sales / {RARER_BY})")
        .filter("rare.legal_form IN ('', common.legal_form)")
        .filter("(rare.country = common.country) IS NOT FALSE")
        .filter(digits[0] == digits[1])
        .groupBy("rare.name")
        .agg(F.max(F.struct("common.sales", "common.name"))["name"].alias("meant"))
    )


def company_spelling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of company names at edit distance 1 as candidates for manual merging.

    Case, spaces, periods and commas are ignored. The sale counts suggest which name is correct.
    """
    return spelling_pairs(read_table(spark, data_dir, "employee_sales"))


def company_golden_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each company's spellings into one golden record and join it to every sale.

    Writes the golden records to ``companies`` and the spellings to ``company_spellings``. Returns
    one row per sale, with null golden record columns if the sale has no usable company name.
    """
    sales = read_table(spark, data_dir, "employee_sales")
    output_dir = output_root(spark, output_dir)
    spellings = write_table(resolve_spellings(sales), f"{output_dir}/company_spellings")
    golden_records = write_table(master_records(spellings), f"{output_dir}/companies")
    lookup = join_lookup(
        spellings.select("company", "company_id"), golden_records, ["company_id"]
    )
    sale_rows = sales.select(
        F.col("id").alias("sale_id"), "caller_id", "quantity", "company"
    )
    return join_lookup(sale_rows, lookup, ["company"], "left")
