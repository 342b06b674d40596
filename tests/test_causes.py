"""Cause rules and classifiers: keyword flags on made-up notes, held-out accuracy on the labelled events."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicpulse.plans import cause_model, causes, clean
from civicpulse.sources.tables import Tables


def test_keyword_and_place_flags(spark):
    # made-up notes for the test
    rows = [("E1", "Teachers protested at the school over water cuts", "Old Market"),
            ("E2", "وقفة تضامنية مع غزة", None), ("E3", None, "University Circle")]
    ev = spark.createDataFrame(rows, "event_id_cnty string, notes string, location string")
    flags = {r.event_id_cnty: r for r in causes.cause_keyword_flags(ev).collect()}
    assert flags["E1"].cause_service_delivery and not flags["E1"].cause_education_issues
    assert flags["E2"].cause_palestinian_solidarity and flags["E3"].n_causes == 0
    places = {r.event_id_cnty: r for r in causes.place_type_flags(ev).collect()}
    assert places["E1"].near_school and places["E1"].near_commercial and not places["E1"].near_hospital
    assert places["E3"].near_university and places["E3"].near_public_square


@pytest.mark.parametrize("report", ["cause_flag_trends_monthly", "cause_flag_combinations", "cause_keyword_flags"])
def test_keywords_take_no_regular_expressions(spark, data_dir, report):
    """Tried at every letter of every note, they take most of the time of a report."""
    plan = getattr(causes, f"{report}_job")(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "Contains(" in plan and "RLIKE" not in plan


@pytest.mark.parametrize("report", ["cause_keyword_flags", "cause_flag_combinations"])
def test_english_keywords_are_searched_in_one_walk(spark, data_dir, report):
    plan = getattr(causes, f"{report}_job")(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert not [k for words in causes.CAUSE_KEYWORDS_EN.values() for k in words if f", {k})" in plan]


def test_every_keyword_is_found(spark):
    """Each keyword of each cause alone, between other letters, raises the flags of the causes that it belongs to."""
    words = {c: causes.CAUSE_KEYWORDS_EN[c] + causes.CAUSE_KEYWORDS_AR[c] for c in causes.CAUSE_KEYWORDS_EN}
    notes = [f"x{k.upper()}x" for keys in words.values() for k in keys] + ["", "unpaid  wages", None]
    for r in causes.cause_keyword_flags(spark.createDataFrame([(n, n) for n in notes], "event_id_cnty string, notes string")).collect():
        found = {c for c, keys in words.items() if any(k in (r.event_id_cnty or "").lower() for k in keys)}
        found -= {"education_issues"} if "service_delivery" in found else set()
        assert {c for c in words if r[f"cause_{c}"]} == found and r.n_causes == len(found)


def test_cause_of_phrases(spark):
    # made-up notes for the test
    expected = {"Residents protested against the cost of living.": ("cost of living", "economic_grievances"),
                "Shopkeepers denounced inflation.": ("inflation", "economic_grievances"),
                "Residents blocked a road demanding repairs.": ("repairs", "service_delivery"),
                "Residents protested against pollution.": ("pollution", "other"), "A quiet day.": (None, None)}
    ev = spark.createDataFrame([(n, n) for n in expected], "event_id_cnty string, notes string")
    assert {r.event_id_cnty: (r.cause_phrase, r.phrase_cause) for r in causes.contextual_cause_phrases(ev).collect()} == expected


def test_relabel_override(spark):
    pred = spark.createDataFrame([("E1", "education_issues"), ("E2", "education_issues"), ("E3", "other")],
                                 "event_id_cnty string, primary_cause string")
    ev = spark.createDataFrame([("E1", "Students blocked the ROAD"), ("E2", None), ("E3", "water")],
                               "event_id_cnty string, notes string")
    out = {r.event_id_cnty: r for r in causes.cause_relabel_override(pred, ev).collect()}
    assert out["E1"].final_cause == "service_delivery" and out["E1"].changed
    assert not out["E2"].changed and not out["E3"].changed


def _share(rows):
    return sum(r.correct for r in rows) / len(rows)


@pytest.mark.parametrize(("folder", "least"), [("sf0.01", 0.8), ("odd", 0.8), ("sf0.1", 0.9)])
def test_causes_of_unseen_labels(spark, data_dir, scratch, folder, least):
    t = Tables(spark, f"{data_dir}/{folder}")
    ev, labels = clean.clean_events(t.conflict_events, columns=["event_id_cnty", "notes"]), clean.event_cause_labels(t.event_labels)
    predicted, evaluated = causes.classify_primary_cause(ev, labels, f"{scratch}/primary")
    rows = evaluated.collect()
    top = Counter(r.true_cause for r in rows).most_common(1)[0][1] / len(rows)
    right = _share(rows)
    assert right >= max(least, top + 0.3)
    # confidences are near the share of right answers, tell more than it does, and are lower where it is wrong
    assert abs(sum(r.confidence for r in rows) / len(rows) - right) <= 0.05
    assert sum((r.confidence - r.correct) ** 2 for r in rows) / len(rows) <= right * (1 - right)
    assert _share([r for r in rows if r.confidence < 0.8]) < _share([r for r in rows if r.confidence >= 0.8]) - 0.2
    got = predicted.collect()
    assert len(got) == ev.count() and all(r.primary_cause in causes.PRIMARY_CAUSES and 0 <= r.primary_cause_confidence <= 1 for r in got)
    unknown = {r.event_id_cnty for r in ev.where("notes is null").collect()}
    mean = lambda own: sum(own) / len(own)
    assert mean([r.primary_cause_confidence for r in got if r.event_id_cnty in unknown]) < mean([r.primary_cause_confidence for r in got if r.event_id_cnty not in unknown])


def test_specific_causes_of_unseen_labels(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.1")
    labels = clean.event_cause_labels(t.event_labels)
    _, evaluated = causes.classify_specific_cause(clean.clean_events(t.conflict_events, columns=["event_id_cnty", "notes"]), labels, f"{scratch}/specific")
    rows = evaluated.collect()
    pairs = Counter((r.specific_cause, r.primary_cause) for r in labels.where("specific_cause is not null").collect())
    broad = {fine: cause for (fine, cause), _ in sorted(pairs.items(), key=lambda x: x[1])}
    assert _share(rows) >= 0.7
    assert sum(broad[r.true_cause] == broad[r.predicted_cause] for r in rows) >= 0.9 * len(rows)


def test_own_label_has_no_part_in_the_answer(spark, data_dir, scratch):
    t = Tables(spark, f"{data_dir}/sf0.01")
    ev, labels = clean.clean_events(t.conflict_events, columns=["event_id_cnty", "notes"]).cache(), clean.event_cause_labels(t.event_labels).select("event_id_cnty", "primary_cause")
    one = labels.where("primary_cause = 'palestinian_solidarity'").orderBy("event_id_cnty").first().event_id_cnty
    changed = labels.withColumn("primary_cause", F.when(F.col("event_id_cnty") == one, "environmental").otherwise(F.col("primary_cause")))
    before, after = [causes.classify_primary_cause(ev, x, f"{scratch}/{i}")[1].where(F.col("event_id_cnty") == one).first() for i, x in enumerate((labels, changed))]
    assert (before.predicted_cause, before.confidence) == (after.predicted_cause, after.confidence) and before.true_cause != after.true_cause


def test_causes_without_labels(spark, scratch):
    ev = spark.createDataFrame([("E1", "notes"), ("E2", None)], "event_id_cnty string, notes string")
    none = spark.createDataFrame([], "event_id_cnty string, primary_cause string")
    predicted, evaluated = causes.classify_primary_cause(ev, none, f"{scratch}/none")
    assert sorted(map(tuple, predicted.collect())) == [("E1", "other", 0.0), ("E2", "other", 0.0)] and evaluated.count() == 0


def test_reports_read_the_stored_causes(spark, data_dir, monkeypatch):
    base = f"{data_dir}/sf0.001"
    learned = causes.classify_primary_cause_job(spark, base).count()
    monkeypatch.setattr(causes, "learn_causes", None)  # learning again would fail
    assert causes.confidence_report_job(spark, base).agg(F.sum("n_events")).first()[0] == learned
    assert causes.cause_relabel_override_job(spark, base).count() == learned


def test_both_kinds_of_causes_share_their_terms(spark, data_dir, scratch, monkeypatch):
    for name in ("conflict_events", "event_labels"):
        getattr(Tables(spark, f"{data_dir}/sf0.001"), name).write.parquet(f"{scratch}/{name}.parquet")
    made = []
    monkeypatch.setattr(causes, "event_terms", lambda events: made.append(1) or cause_model.event_terms(events))
    queue = sorted(causes.low_confidence_queue_job(spark, scratch).collect())
    notes = {r.event_id_cnty: r.notes for r in clean.clean_events(Tables(spark, scratch).conflict_events).collect()}
    assert len(made) == 1 and [r["rank"] for r in queue] == list(range(1, len(queue) + 1)) and queue
    assert all(r.notes_preview == (notes[r.event_id_cnty] and notes[r.event_id_cnty][:200]) for r in queue)


def _flagged_rows(spark, folder):
    ev = clean.clean_events(Tables(spark, folder).conflict_events)
    return ev, causes.cause_keyword_flags(ev, keep=["event_date", "fatalities"]).collect()


def test_cause_flag_combinations_against_counting(spark, data_dir):
    from collections import Counter

    for folder in ("sf0.01", "odd"):
        ev, rows = _flagged_rows(spark, f"{data_dir}/{folder}")
        counts = Counter(tuple(r[c] for c in causes.CAUSE_FLAGS) for r in rows)
        order = sorted(counts.items(), key=lambda kv: (-kv[1], sum(kv[0]), "".join(str(int(b)) for b in kv[0])))
        got = causes.cause_flag_combinations(causes.cause_keyword_flags(ev)).orderBy("rank").collect()
        assert [(tuple(r[c] for c in causes.CAUSE_FLAGS), r.n_events, r.n_causes) for r in got] == [
            (k, n, sum(k)) for k, n in order[:10]]


def test_cause_flag_trends_against_counting(spark, data_dir):
    import datetime as dt
    from collections import defaultdict

    ev, rows = _flagged_rows(spark, f"{data_dir}/odd")
    exp = defaultdict(lambda: [0, 0])
    totals = defaultdict(int)
    for r in rows:
        q = dt.date(r.event_date.year, 3 * ((r.event_date.month - 1) // 3) + 1, 1)
        totals[q] += 1
        hit = [c[len("cause_"):] for c in causes.CAUSE_FLAGS if r[c]] or ["no_keyword_cause"]
        for c in hit:
            exp[(q, c)][0] += 1
            exp[(q, c)][1] += r.fatalities or 0
    got = causes.cause_flag_trends(ev, "quarter").collect()
    assert len(got) == 10 * len(totals)
    for g in got:
        assert [g.n_events, g.total_fatalities] == exp.get((g.period_start, g.cause), [0, 0])
        assert g.period_events == totals[g.period_start]
    assert sum(g.n_events for g in got if g.cause == "no_keyword_cause") == sum(r.n_causes == 0 for r in rows)


def test_keyword_flags_agree_with_hand_labels(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.1")
    flags = causes.cause_keyword_flags(clean.clean_events(t.conflict_events)).join(clean.event_cause_labels(t.event_labels), "event_id_cnty")
    # some notes end with an Arabic slogan that names another cause than the label does
    plain = clean.clean_events(t.conflict_events).where("notes not rlike '[\\\\u0600-\\\\u06FF]'").select("event_id_cnty")
    names = {"tribal_violence": "tribal_clan_violence", "violence_other": "violence_assault"}
    for label in set(causes.PRIMARY_CAUSES) - {"environmental", "other"}:
        flag = f"cause_{names.get(label, label)}"
        hit = flags.where(f"primary_cause = '{label}'").selectExpr(f"avg(int({flag}))").first()[0]
        right = flags.where(flag).join(plain, "event_id_cnty").selectExpr(f"avg(int(primary_cause = '{label}'))").first()[0]
        assert hit > 0.75 and right > 0.8, (label, hit, right)


def test_notes_are_split_once():
    assert str(cause_model.note_terms("notes")).count("split(") == 1


def test_pairs_of_words_are_made_in_one_walk(spark):
    assert str(cause_model.note_terms("notes")).count("filter(") == 1
    notes = spark.createDataFrame([("Shops shut down, shut down",), ("Shops",), ("",), (None,)], "notes string")
    assert [len(r.terms) for r in notes.select(cause_model.note_terms("notes").alias("terms")).collect()] == [6, 1, 0, 0]


def test_events_are_judged_together():
    """Many events in one call, some without terms, get what each would get alone."""
    rng = np.random.default_rng(3)
    terms, weights = np.zeros((cause_model.FOLDS, 3, cause_model.TERMS), np.float32), np.zeros(cause_model.TERMS, np.float32)
    terms[:, :, :50], weights[:50] = rng.integers(0, 9, (cause_model.FOLDS, 3, 50)), rng.random(50)
    counts = cause_model.Counts(np.full((cause_model.FOLDS, 3), 9.0), terms, weights)
    events = [[], *(rng.choice(50, n, replace=False).tolist() for n in rng.integers(0, 20, 2500)), []]
    best, clear = counts.judge(pa.array(events, pa.list_(pa.int32())), frozenset((1, 2)))
    priors, scores = counts.model(frozenset((1, 2)))
    for event, label, ahead in zip(events, best, clear, strict=True):
        total = np.sort(priors + scores[np.array(event, int)].sum(0))
        assert (priors + scores[np.array(event, int)].sum(0))[label] == pytest.approx(total[-1], abs=1e-4)
        assert ahead == pytest.approx(np.log1p(total[-1] - total[-2]), abs=1e-4)


def test_notes_are_read_once_to_cluster(spark, data_dir):
    """Clusters are learned from stored term counts, and notes alike but for case and white space go together."""
    ev = clean.clean_events(Tables(spark, f"{data_dir}/sf0.001").conflict_events, columns=["event_id_cnty", "notes"]).where("notes is not null")
    loud = ev.select(F.concat(F.lit("L"), "event_id_cnty").alias("event_id_cnty"), F.concat(F.lit("  "), F.upper("notes")).alias("notes"))
    found = causes.cluster_event_notes(ev.unionByName(loud))
    assert "note-clusters" in found.inputFiles()[0]
    got = {r.event_id_cnty: r.cluster for r in found.collect()}
    assert len(got) == 2 * ev.count() and all(got[f"L{k}"] == c for k, c in got.items() if f"L{k}" in got)
