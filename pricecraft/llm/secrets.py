"""Find credentials in documents; a random forest removes false positives.

Candidates are runs of 16 or more credential characters that hold a digit, and values
of 6 or more characters that are assigned to a credential word, as in "password = ...".
Each is described by its length, its changes between character kinds, the share of it that
common words cover, whether it stands in a path or address, and the words before it.  A
random forest trained on labelled findings decides which candidates are secrets.

Everything runs as DataFrame expressions and MLlib; documents without candidates cost two
regular expressions.  A value that occurs several times in a document is one finding: it is
judged at each of its places and keeps the highest score.  Null and empty texts have no
findings, an empty table gives none, and rows that repeat id and text share theirs.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecraft.llm.tables import corpus_table

CREDENTIAL = r"(?i:passw(?:or)?d|passphrase|pwd|secret|token|credential|(?:api|access|private|secret).?key)"
ASSIGNED = r"[\"']?\s{0,2}[:=]\s{0,2}[\"']?"
CANDIDATE = (
    rf"(?<=[:=\s\"'])(?<={CREDENTIAL}{ASSIGNED})"
    r"[^\s\"'<>\[\](){},;\\]{5,}[^\s\"'<>\[\](){},;\\.:!?]"
    r"|(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{16,}={0,2}"
)
#: Characters before and after a candidate that count as its surroundings.
AROUND = 40
REDACTED = "[SECRET]"
#: Labelled findings composed for training, and the forest's size.
FINDINGS, TREES, DEPTH = 4000, 30, 8

#: Common words; the share of a candidate that they cover tells names from random strings.
WORDS = (
    "the and for with that this from page index image user name file test data main item order number version "
    "release report summary article product section chapter table figure draft final config service system module "
    "update backup archive photo video audio document example your key token secret here placeholder sample default "
    "password login required optional string none null true false missing invalid incorrect changed reset enter "
    "forgot protected value field must not environ getenv request response header expired policy"
).split()
SECRET_WORDS = r"(?i)(token|secret|passw(or)?d|passphrase|pwd|(api|access|private|secret).?key|auth|credential|private|bearer)\W{0,6}$"
OTHER_WORDS = r"(?i)(sha\d*|md5|commit|checksum|hash|uuid|etag|digest|revision|build|order|invoice|session|id|ref|isbn|card|iban|phone)\W{0,6}$"
PLACEHOLDER = r"(?i)example|your|xxxx|placeholder|dummy|sample|changeme|0000000|1234567"

#: Made-up credentials in their usual surroundings; ``r`` is a random hex string of 64 digits.
SECRETS = (
    "concat('token = \"', substr(r, 1, 40), '\" ')",
    "concat('secret: ', base64(unhex(substr(r, 1, 48))), ' ')",
    "concat('aws_access_key_id = AKIA', upper(substr(translate(r, '01', 'QZ'), 1, 15)), '7 ')",
    "concat('export GITHUB_TOKEN=ghp_', substr(base64(unhex(r)), 1, 36), ' ')",
    "concat('password = ', substr(base64(unhex(r)), 1, 18), '8 ')",
    "concat('\"api_key\": \"', substr(r, 1, 32), '\", ')",
    "concat('Authorization: Bearer ', replace(base64(unhex(r)), '=', ''), ' ')",
    "concat('private key ', base64(unhex(r)), ' ')",
    "concat('password = ', initcap(translate(substr(r, 1, 7), '123456789', 'onrtshlmu')), substr(r, 9, 1), '&', ascii(r) % 10, ' ')",
    "concat('db_password: ', translate(substr(r, 1, 6), '0123456789', 'uinrtshlmo'), ascii(r) % 10, translate(substr(r, 8, 5), '0123456789', 'uinrtshlmo'), '7 ')",
    "concat('token = ', translate(substr(r, 1, 28), '0123456789', 'QGHKMWprst'), ' ')",
    "concat('pwd=', translate(substr(r, 1, 5), '0123456789', 'uinrtshlmo'), '!', substr(translate(r, 'abcdef', '123456'), 9, 3), ' ')",
)
#: Made-up strings that look alike but give no access.
LOOKALIKES = (
    "concat('commit ', substr(r, 1, 40), ' ')",
    "concat('sha256: ', r, ' ')",
    "concat('id ', substr(r, 1, 8), '-', substr(r, 9, 4), '-4', substr(r, 14, 3), '-a', substr(r, 18, 3), '-', substr(r, 21, 12), ' ')",
    "concat('order ', translate(substr(r, 1, 16), 'abcdef', '123456'), ' ')",
    "concat('the ', translate(substr(r, 1, 16), 'abcdef', '987654'), ' on ')",
    "concat('see http://www.host.org/archive/report-', substr(r, 1, 4), '/page-index-2019 ')",
    "concat('file /data/images/photo_', substr(r, 1, 8), '/summary_report_7 ')",
    "concat('api_key = your-api-key-here-', substr(r, 1, 1), '1234567 ')",
    "concat('token = \"xxxxxxxxxxxxxxxx', substr(translate(r, 'abcdef', '000000'), 1, 4), '\" ')",
    "concat('version release-notes-update-', translate(substr(r, 1, 4), 'abcdef', '123456'), '-final ')",
    "concat('section_chapter_table_', translate(substr(r, 1, 2), 'abcdef', '123456'), ' ')",
    "concat('password: ', element_at(split('required optional incorrect missing changed protected expired invalid', ' '), ascii(r) % 8 + 1), ' ')",
    "concat('token: ', translate(substr(r, 1, 6 + ascii(r) % 6), '0123456789', 'aeioulnrst'), ' ')",
    "concat('secret = ', element_at(split('os.environ request.header config.token_value get_secret_value user.password', ' '), ascii(r) % 5 + 1), ' ')",
    "concat('api_key: string_', translate(substr(r, 1, 5), '0123456789', 'aeioulnrst'), ' ')",
    "concat('iban ', upper(translate(substr(r, 1, 22), 'abcdef', '123456')), ' ')",
)


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, value, start, before, after`` for every place of a candidate.

    ``start`` is the first place of the value.  The text is cut at its candidates once, and the
    surroundings of each are taken from the cuts.
    """
    cut = docs.select(
        "doc_id",
        "text",
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"),
        F.split("text", CANDIDATE, -1).alias("between"),
    ).where(F.size("found") > 0)
    place = f"""struct(
        value,
        locate(value, text) as start,
        right(concat(coalesce(get(found, i - 1), ''), between[i]), {AROUND}) as before,
        left(concat(between[i + 1], coalesce(get(found, i + 1), '')), {AROUND}) as after)"""
    places = cut.select("doc_id", F.xxhash64("text").alias("text_hash"), F.expr(f"explode(transform(found, (value, i) -> {place})) as place"))
    return places.select("doc_id", "text_hash", "place.*")


def _share(pattern: str) -> Column:
    return 1 - F.length(F.regexp_replace("value", pattern, "")) / F.length("value")


def _flag(condition: Column) -> Column:
    return condition.cast("double")


def features() -> dict[str, Column]:
    """What the forest sees of a candidate."""
    runs = F.regexp_extract_all("value", F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"), F.lit(0))
    return {
        "length": F.length("value").cast("double"),
        "transitions": F.size(runs) / F.length("value"),
        "longest_run": F.array_max(F.transform(runs, F.length)) / F.length("value"),
        "variety": F.size(F.array_distinct(F.split("value", ""))) / F.least(F.length("value"), F.lit(40)),
        "digits": _share("[0-9]"),
        "capitals": _share("[A-Z]"),
        "signs": _share("[^A-Za-z0-9]"),
        "hexadecimal": _flag(F.col("value").rlike("^[0-9a-f]+$")),
        "words": _share("(?i)" + "|".join(sorted(WORDS, key=len, reverse=True))),
        "placeholder": _flag(F.col("value").rlike(PLACEHOLDER)),
        "path": _flag(F.col("value").rlike("/.*/") | F.col("before").rlike(r"[/.]\S*$")),
        "secret_word": _flag(F.col("before").rlike(SECRET_WORDS)),
        "other_word": _flag(F.col("before").rlike(OTHER_WORDS)),
        "assigned": _flag(F.col("before").rlike(r"""[=:]\s*["']?$""")),
        "quoted": _flag(F.col("before").rlike("""["']$""") & F.col("after").rlike("""^["']""")),
    }


def labelled_findings(spark: SparkSession, n: int = FINDINGS) -> DataFrame:
    """``doc_id, text, label``: made-up credentials and lookalikes, half of each."""

    def kind(choices: tuple[str, ...]) -> str:
        return f"element_at(array({', '.join(choices)}), cast(id div 2 % {len(choices)} + 1 as int))"

    rows = spark.range(n).selectExpr("id", "id % 2 as label", "sha2(cast(id as string), 256) as r")
    text = f"concat('text before ', if(label = 1, {kind(SECRETS)}, {kind(LOOKALIKES)}), 'and after')"
    return rows.selectExpr("id as doc_id", f"{text} as text", "cast(label as double) as label")


def train_forest(labelled: DataFrame, trees: int = TREES, depth: int = DEPTH) -> PipelineModel:
    """Fit the forest on ``labelled (doc_id, text, label)``, one finding in each text."""
    rows = find_candidates(labelled).join(labelled.select("doc_id", "label"), "doc_id")
    assembler = VectorAssembler(inputCols=list(features()), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=17)
    data = assembler.transform(rows.select("label", *[c.alias(n) for n, c in features().items()]))
    return PipelineModel([assembler, forest.fit(data)])


def find_secrets(docs: DataFrame, forest: PipelineModel) -> DataFrame:
    """Every candidate of ``docs (doc_id, text)`` with its ``score`` and verdict ``is_secret``."""
    key = ["doc_id", "text_hash", "value", "start"]
    judged = forest.transform(find_candidates(docs).select(*key, *[c.alias(n) for n, c in features().items()]))
    found = judged.groupBy(*key).agg(F.max(vector_to_array("probability")[1]).alias("score"))
    return found.withColumn("is_secret", F.col("score") >= 0.5)


def redact_secrets(docs: DataFrame, forest: PipelineModel) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; no row and no other column changes."""
    found = find_secrets(docs, forest).where("is_secret")
    by_text = found.groupBy("doc_id", "text_hash").agg(F.collect_set("value").alias("secrets"))
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.xxhash64("d.text") == F.col("s.text_hash"))
    longest_first = "array_sort(s.secrets, (a, b) -> length(b) - length(a))"
    text = F.expr(f"coalesce(aggregate({longest_first}, d.text, (t, s) -> replace(t, s, '{REDACTED}')), d.text)")
    joined = docs.alias("d").join(by_text.alias("s"), same, "left")
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidates of all documents; values are given by digest, never in clear."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_forest(labelled_findings(spark)))
    return found.select(
        "doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "score", "is_secret"
    )
