"""Event causes: keyword flags, place types, phrase extraction, learned causes and the reports on them.

Keyword rules run as JVM regular expressions (one alternation per category).  Causes are learned from the
hand labels once (``cause_model``) and stored; the reports read the stored labels.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, NGram, Normalizer, RegexTokenizer, SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions.text import beyond_ascii, contains_any, groups_found
from civicpulse.operators.aggregates import rank_top, with_share
from civicpulse.plans.cause_model import QUOTED, event_terms, learn_causes
from civicpulse.plans.clean import clean_events, event_cause_labels
from civicpulse.sources import store
from civicpulse.sources.tables import Tables, table_path

# Wording that sets the notes of one hand-labelled cause apart from those of the others, matched as
# substrings of the lower-cased notes.  Cause phrases are labelled by the same keywords, so these leave
# out the protest wording and the article before a phrase.
CAUSE_KEYWORDS_EN = {
    "labor_workers_rights": ["unpaid wages", "overdue wages", "factory workers", "sector employees", "on strike", "pay rise", "unsafe work", "shift allowances", "layoff of staff"],
    "palestinian_solidarity": ["rallied in solidarity", "besieged strip"],
    "tribal_clan_violence": ["clans clashed", "land dispute"],
    "economic_grievances": ["fuel prices", "rising prices", "inflation", "living costs", "cost of", "poverty", "lack of jobs", "bills", "sales tax", "bread subsidies"],
    "government_policy": ["election law", "criticised parliament", "detained activists"],
    "service_delivery": ["water cuts", "blocked a road", "repairs"],
    "education_issues": ["university fees", "students protested", "students gathered"],
    "healthcare_issues": ["patients", "medicine shortages"],
    "violence_assault": ["gunmen", "assaulted"],
}

# Arabic keywords for the same categories (common protest and grievance vocabulary).
CAUSE_KEYWORDS_AR = {
    "labor_workers_rights": ["عمال", "فرص عمل", "رواتب", "أجور", "إضراب", "البطالة"],
    "palestinian_solidarity": ["تضامن", "فلسطين", "غزة", "الأقصى"],
    "tribal_clan_violence": ["عشيرة", "عشائر", "قبيلة"],
    "economic_grievances": ["الأسعار", "أسعار", "تضخم", "ضريبة", "الخبز", "المحروقات"],
    "government_policy": ["الحكومة", "البرلمان", "مجلس النواب", "وزارة", "قانون"],
    "service_delivery": ["المياه", "الكهرباء", "انقطاع", "الطرق", "الخدمات"],
    "education_issues": ["المعلمين", "معلم", "طلاب", "مدرسة", "جامعة"],
    "healthcare_issues": ["مستشفى", "الصحة", "أطباء", "ممرضين"],
    "violence_assault": ["اعتداء", "قتل", "إطلاق نار", "طعن", "جرحى"],
}

# Place-type keywords, matched in the lower-cased location and notes.
PLACE_KEYWORDS = {
    "university": ["university", "جامعة", "college"],
    "school": ["school", "مدرسة"],
    "hospital": ["hospital", "مستشفى", "medical", "clinic"],
    "government": ["government", "ministry", "وزارة", "municipal", "parliament", "embassy"],
    "religious": ["mosque", "مسجد", "church", "كنيسة"],
    "public_square": ["circle", "دوار", "square", "ساحة"],
    "commercial": ["market", "سوق", "mall", "shopping"],
}

# Broad cause labels of the classifier.
PRIMARY_CAUSES = ["labor_workers_rights", "palestinian_solidarity", "government_policy", "economic_grievances",
                  "tribal_violence", "education_issues", "healthcare_issues", "service_delivery", "violence_other",
                  "environmental", "other"]

# Override rule: education predictions whose notes mention these service words become service_delivery.
RELABEL_FROM, RELABEL_TO = "education_issues", "service_delivery"
RELABEL_KEYWORDS = ["water", "electricity", "road", "services"]

# Protest wording that introduces a cause phrase, and the regular expression extracting it.
CAUSE_PHRASE_RX = (r"(?i)\b(protested against|protested|opposed|denounced|demanding|demanded|rallied against|"
                   r"gathered over|over|due to|against)\s+(?:the\s+)?([^.;,\"]+)")
DEMAND_RX = r"(?i)\b(?:demanding|demanded|calling for|called for)\s+(?:the\s+)?([^.;,\"]+)"
TARGET_RX = r"(?i)\b(ministry of [a-z ]+|municipality|government|parliament|governor|company|university|hospital)\b"
TRIGGER_RX = r"(?i)\b(?:after|following|because of|due to)\s+(?:the\s+)?([^.;,\"]+)"
OUTCOME_RX = r"(?i)\b(\d+ were (?:detained|arrested|injured|killed)[^.;\"]*|dispersed[^.;\"]*|ended peacefully|traffic was diverted)"


def _lower(col: str) -> Column:
    return F.lower(F.col(col))


CAUSE_FLAGS = [f"cause_{c}" for c in CAUSE_KEYWORDS_EN]


def cause_keyword_flags(ev: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Nine cause flags from English and Arabic keywords in the notes; education yields to service delivery.

    Arabic keywords are only searched in notes that have letters beyond ASCII.

    ``keep`` names further event columns to carry beside the flags (for reports by period or place).
    """
    ev = ev.withColumn("_text", _lower("notes")).withColumn("_english", groups_found(F.col("_text"), list(CAUSE_KEYWORDS_EN.values())))
    ev = ev.withColumn("_beyond", beyond_ascii("_text"))
    flags = {c: (F.col("_english").bitwiseAND(F.lit(1 << i)) > 0) | contains_any(F.col("_beyond"), CAUSE_KEYWORDS_AR[c]) for i, c in enumerate(CAUSE_KEYWORDS_EN)}
    flags["education_issues"] = flags["education_issues"] & ~flags["service_delivery"]
    out = ev.select("event_id_cnty", *(keep or []), *[v.alias(f"cause_{k}") for k, v in flags.items()])
    n = sum(F.col(f"cause_{k}").cast("int") for k in flags)
    return out.withColumn("n_causes", n.cast("int"))


def place_type_flags(ev: DataFrame) -> DataFrame:
    loc, notes = _lower("location"), _lower("notes")
    return ev.select("event_id_cnty", *[
        (contains_any(loc, kws) | contains_any(notes, kws)).alias(f"near_{k}") for k, kws in PLACE_KEYWORDS.items()
    ])


def flag_combinations(flags: DataFrame, cols: list[str], n_col: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent combinations of boolean ``cols``, with ``n_col`` = flags set.

    The group-by has at most 2^len(cols) keys and combines map-side, so a combination held by
    most events is reduced inside each input task.  Ties: fewer flags set, then the flag pattern.
    """
    g = flags.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_events"))
    n_set = sum(F.col(c).cast("int") for c in cols).cast("int")
    bits = F.concat(*[F.col(c).cast("int").cast("string") for c in cols])
    g = g.withColumn(n_col, n_set).withColumn("_bits", bits)
    top = rank_top(g, [F.desc("n_events"), F.asc(n_col), F.asc("_bits")], k)
    return top.select("rank", *cols, n_col, "n_events")


def place_flag_combinations(flags: DataFrame, k: int = 10) -> DataFrame:
    return flag_combinations(flags, [f"near_{p}" for p in PLACE_KEYWORDS], "n_types", k)


def cause_flag_combinations(flags: DataFrame, k: int = 10) -> DataFrame:
    """Most common combinations of the nine cause flags (all-false = no keyword cause)."""
    return flag_combinations(flags, CAUSE_FLAGS, "n_causes", k)


def cause_flag_trends(ev: DataFrame, grain: str = "quarter") -> DataFrame:
    """Events and fatalities per period (``grain`` 'month' or 'quarter') and keyword cause.

    An event with several causes counts once under each; events with none count under
    'no_keyword_cause'.  One grouped pass counts every cause per period (partial aggregation
    before the shuffle); only that small per-period table is unpivoted to a row per cause.
    """
    if grain not in ("month", "quarter"):
        raise ValueError(f"grain must be 'month' or 'quarter', not {grain!r}")
    flags = cause_keyword_flags(ev, keep=["event_date", "fatalities"])
    names = list(CAUSE_KEYWORDS_EN) + ["no_keyword_cause"]
    hit = {c: F.col(f"cause_{c}") for c in CAUSE_KEYWORDS_EN}
    hit["no_keyword_cause"] = F.col("n_causes") == 0
    per = flags.groupBy(F.trunc("event_date", grain).alias("period_start")).agg(
        F.count(F.lit(1)).alias("period_events"),
        *[F.count(F.when(hit[c], 1)).alias(f"n__{c}") for c in names],
        *[F.coalesce(F.sum(F.when(hit[c], F.col("fatalities"))), F.lit(0)).alias(f"f__{c}") for c in names],
    )
    rows = F.array(*[F.struct(F.lit(c).alias("cause"), F.col(f"n__{c}").alias("n_events"),
                              F.col(f"f__{c}").cast("long").alias("total_fatalities")) for c in names])
    long = per.select("period_start", "period_events", F.inline(rows))
    return long.select(
        "period_start", F.year("period_start").alias("year"),
        (F.quarter if grain == "quarter" else F.month)("period_start").alias(grain),
        "cause", "n_events", "total_fatalities", "period_events",
        (100.0 * F.col("n_events") / F.col("period_events")).alias("pct_of_period_events"),
    )


def _first_cause(text: Column) -> Column:
    """First keyword category (in the fixed order) whose keywords appear in the text; else 'other'."""
    expr = None
    for cause in CAUSE_KEYWORDS_EN:
        cond = contains_any(F.lower(text), CAUSE_KEYWORDS_EN[cause] + CAUSE_KEYWORDS_AR[cause])
        expr = F.when(cond, cause) if expr is None else expr.when(cond, cause)
    return expr.otherwise("other")


def contextual_cause_phrases(ev: DataFrame) -> DataFrame:
    """The phrase following protest wording in each event's notes, and the cause its keywords point to."""
    trigger = F.lower(F.regexp_extract("notes", CAUSE_PHRASE_RX, 1))
    phrase = F.trim(F.regexp_extract("notes", CAUSE_PHRASE_RX, 2))
    out = ev.select("event_id_cnty", F.when(trigger != "", trigger).alias("protest_wording"),
                    F.when(phrase != "", phrase).alias("cause_phrase"))
    return out.withColumn("phrase_cause", F.when(F.col("cause_phrase").isNotNull(), _first_cause(F.col("cause_phrase"))))


def extract_event_fields(ev: DataFrame) -> DataFrame:
    """Cause, demand, target, trigger and outcome phrases from the notes, as one struct per event."""
    def grab(rx: str, idx: int = 1) -> Column:
        v = F.trim(F.regexp_extract("notes", rx, idx))
        return F.when(v != "", v)

    fields = F.struct(
        grab(CAUSE_PHRASE_RX, 2).alias("primary_cause"), grab(DEMAND_RX).alias("specific_demand"),
        grab(TARGET_RX).alias("target_authority"), grab(TRIGGER_RX).alias("trigger_event"),
        grab(OUTCOME_RX).alias("outcome"),
    )
    return ev.select("event_id_cnty", fields.alias("fields"))


# ---------------------------------------------------------------- learned causes

def classify_primary_cause(ev: DataFrame, labels: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """(broad cause and confidence of every event, the model's answers for the labelled ones), stored under ``root``."""
    predicted, evaluated = learn_causes(ev, labels, "primary_cause", root)
    return predicted.select("event_id_cnty", F.col("cause").alias("primary_cause"), F.col("confidence").alias("primary_cause_confidence")), evaluated


def classify_specific_cause(ev: DataFrame, labels: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """The same for the fine causes."""
    predicted, evaluated = learn_causes(ev, labels, "specific_cause", root)
    return predicted.select("event_id_cnty", F.col("cause").alias("specific_primary_cause"), F.col("confidence").alias("specific_primary_cause_confidence")), evaluated


def accuracy_reports(evaluated: DataFrame) -> dict[str, DataFrame]:
    """Accuracy on unseen labels: overall, by confidence band, and by cause with its share of the labels."""
    right, n = F.avg(F.col("correct").cast("int")).alias("accuracy"), F.count(F.lit(1)).alias("n_events")
    band = (F.floor(F.least(F.col("confidence"), F.lit(0.99)) * 10) / 10).alias("confidence_from")
    return {
        "accuracy": evaluated.agg(n, right, F.avg("confidence").alias("avg_confidence")),
        "accuracy_by_confidence": evaluated.groupBy(band).agg(n, right, F.avg("confidence").alias("avg_confidence")),
        "accuracy_by_cause": with_share(evaluated.groupBy("true_cause").agg(n, right, F.avg("confidence").alias("avg_confidence")), "n_events"),
    }


def compare_cause_taxonomies(labels: DataFrame, predicted: DataFrame) -> DataFrame:
    a = labels.select("event_id_cnty", F.col("primary_cause").alias("label_a"))
    b = predicted.select("event_id_cnty", F.col("primary_cause").alias("label_b"))
    return a.join(b, "event_id_cnty", "full").groupBy("label_a", "label_b").agg(F.count(F.lit(1)).alias("n_events"))


def confidence_report(pred: DataFrame, threshold: float = 0.70) -> DataFrame:
    c = F.col("primary_cause_confidence")
    return pred.groupBy("primary_cause").agg(
        F.count(F.lit(1)).alias("n_events"), F.min(c).alias("min_conf"), F.max(c).alias("max_conf"),
        F.avg(c).alias("avg_conf"), F.stddev_samp(c).alias("stddev_conf"),
        F.count(F.when(c < threshold, 1)).alias("low_conf_events"),
    )


def low_confidence_queue(primary: DataFrame, specific: DataFrame, ev: DataFrame, k: int = 20,
                         threshold: float = 0.70) -> DataFrame:
    """The ``k`` least certain events of ``ev``; only their notes are looked up."""
    j = primary.join(specific, "event_id_cnty")
    pc, sc = F.col("primary_cause_confidence"), F.col("specific_primary_cause_confidence")
    u = j.where((pc < threshold) | (sc < threshold)).withColumn("_least", F.least(pc, sc))
    top = rank_top(u, [F.asc("_least"), F.asc("event_id_cnty")], k)
    notes = ev.join(F.broadcast(top.select("event_id_cnty")), "event_id_cnty", "left_semi").select("event_id_cnty", F.substring("notes", 1, 200).alias("notes_preview"))
    return top.join(notes, "event_id_cnty").select("rank", "event_id_cnty", "primary_cause", "primary_cause_confidence", "specific_primary_cause",
                      "specific_primary_cause_confidence", "notes_preview")


def cause_trends_yearly(ev: DataFrame, pred: DataFrame) -> DataFrame:
    j = ev.select("event_id_cnty", F.year("event_date").cast("int").alias("year"), "fatalities").join(pred, "event_id_cnty")
    g = j.groupBy("year", "primary_cause").agg(F.count(F.lit(1)).alias("n_events"), F.sum("fatalities").alias("total_fatalities"))
    return with_share(g, "n_events", "pct_of_year", by=["year"])


def cause_relabel_override(pred: DataFrame, ev: DataFrame) -> DataFrame:
    j = pred.join(ev.select("event_id_cnty", "notes"), "event_id_cnty", "left")
    hit = (F.col("primary_cause") == RELABEL_FROM) & contains_any(F.lower(F.col("notes")), RELABEL_KEYWORDS)
    final = F.when(hit, F.lit(RELABEL_TO)).otherwise(F.col("primary_cause"))
    return j.select("event_id_cnty", F.col("primary_cause").alias("original_cause"), final.alias("final_cause")).withColumn(
        "changed", F.col("original_cause") != F.col("final_cause"))


def cluster_event_notes(ev: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """K-means on L2-normalised TF-IDF vectors of the notes (quoted slogans and numbers removed).

    The term counts are stored first, since weights, clusters and answers each take passes over them.
    """
    text = F.lower(F.trim(F.regexp_replace(F.regexp_replace("notes", QUOTED, " "), r"[0-9]+", " ")))
    docs = ev.where(F.col("notes").isNotNull()).select("event_id_cnty", text.alias("_text"))
    terms = Pipeline(stages=[
        RegexTokenizer(inputCol="_text", outputCol="_tokens", pattern=r"[^\p{L}]+", gaps=True, minTokenLength=3),
        NGram(n=2, inputCol="_tokens", outputCol="_bigrams"),
        SQLTransformer(statement="SELECT *, concat(_tokens, _bigrams) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=1 << 16),
    ])
    counted = terms.fit(docs).transform(docs).select("event_id_cnty", "_tf")
    counted = store.write_and_read(counted, f"{store.fresh_root(ev.sparkSession, 'note-clusters')}/terms")
    clusters = Pipeline(stages=[
        IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=5),
        Normalizer(inputCol="_tfidf", outputCol="_features", p=2.0),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed, maxIter=40),
    ])
    return clusters.fit(counted).transform(counted).select("event_id_cnty", F.col("cluster").cast("int"))


# ---------------------------------------------------------------- jobs (spark, base_dir)

FLAG_TREND_COLUMNS = ["event_id_cnty", "event_date", "fatalities", "notes"]


def _events(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return clean_events(Tables(spark, base_dir).conflict_events, columns=columns)


def _tables_root(spark: SparkSession, base_dir: str) -> str:
    """Where the causes learned from this state of the event and label tables are stored."""
    t = [table_path(base_dir, name) for name in ("conflict_events", "event_labels")]
    return f"{store.default_root(spark)}/causes-{store.fingerprint(spark, t)}"


def learn_and_store(spark: SparkSession, base_dir: str, label: str) -> str:
    """Learn ``label`` from the tables as they are now, and store causes and accuracy reports; returns the folder."""
    t, root = Tables(spark, base_dir), f"{_tables_root(spark, base_dir)}/{label}"
    classify = {"primary_cause": classify_primary_cause, "specific_cause": classify_specific_cause}[label]
    terms = f"{_tables_root(spark, base_dir)}/terms"
    if store.current_path(spark, terms) is None:  # broad and fine causes are learned from the same terms
        store.write_version(event_terms(_events(spark, base_dir, ["event_id_cnty", "notes"])), terms)
    predicted, evaluated = classify(store.read_current(spark, terms), event_cause_labels(t.event_labels), f"{root}/model")
    for name, report in accuracy_reports(evaluated).items():
        store.write_version(report, f"{root}/{name}")
    store.write_version(evaluated, f"{root}/evaluation")
    store.write_version(predicted, f"{root}/causes")
    return root


def stored_causes(spark: SparkSession, base_dir: str, label: str, table: str = "causes") -> DataFrame:
    """A table of ``learn_and_store``; learned now only if that was never done for these tables."""
    root = f"{_tables_root(spark, base_dir)}/{label}"
    if store.current_path(spark, f"{root}/causes") is None:
        learn_and_store(spark, base_dir, label)
    return store.read_current(spark, f"{root}/{table}")


def cause_keyword_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cause_keyword_flags(_events(spark, base_dir, ["event_id_cnty", "notes"]))


def place_type_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return place_type_flags(_events(spark, base_dir, ["event_id_cnty", "notes", "location"]))


def place_flag_combinations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return place_flag_combinations(place_type_flags(_events(spark, base_dir, ["event_id_cnty", "notes", "location"])))


def cause_flag_combinations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cause_flag_combinations(cause_keyword_flags(_events(spark, base_dir, ["event_id_cnty", "notes"])))


def cause_flag_trends_quarterly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cause_flag_trends(_events(spark, base_dir, FLAG_TREND_COLUMNS), "quarter")


def cause_flag_trends_monthly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cause_flag_trends(_events(spark, base_dir, FLAG_TREND_COLUMNS), "month")


def contextual_cause_phrases_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return contextual_cause_phrases(_events(spark, base_dir, ["event_id_cnty", "notes"]))


def extract_event_fields_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_event_fields(_events(spark, base_dir, ["event_id_cnty", "notes"]))


def classify_primary_cause_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn the broad causes, store them with accuracy reports and a labelled event table; return the causes."""
    root = learn_and_store(spark, base_dir, "primary_cause")
    causes = store.read_current(spark, f"{root}/causes")
    store.write_version(clean_events(Tables(spark, base_dir).conflict_events).join(causes, "event_id_cnty", "left"), f"{root}/clean_events_with_causes")
    return causes


def classify_specific_cause_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return store.read_current(spark, f"{learn_and_store(spark, base_dir, 'specific_cause')}/causes")


def evaluate_cause_confidence_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each labelled event with the cause and confidence that a model gives which hasn't seen its label."""
    return stored_causes(spark, base_dir, "primary_cause", "evaluation")


def compare_cause_taxonomies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return compare_cause_taxonomies(event_cause_labels(Tables(spark, base_dir).event_labels), stored_causes(spark, base_dir, "primary_cause"))


def confidence_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return confidence_report(stored_causes(spark, base_dir, "primary_cause"))


def low_confidence_queue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return low_confidence_queue(stored_causes(spark, base_dir, "primary_cause"), stored_causes(spark, base_dir, "specific_cause"), _events(spark, base_dir, ["event_id_cnty", "notes"]))


def cause_trends_yearly_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cause_trends_yearly(_events(spark, base_dir, ["event_id_cnty", "event_date", "fatalities"]), stored_causes(spark, base_dir, "primary_cause"))


def cause_relabel_override_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cause_relabel_override(stored_causes(spark, base_dir, "primary_cause"), _events(spark, base_dir, ["event_id_cnty", "notes"]))


def cluster_event_notes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cluster_event_notes(_events(spark, base_dir, ["event_id_cnty", "notes"]))
