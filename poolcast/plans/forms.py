"""Form tabs to participants and predictions.

Participants come from the group tab: each `Nombre` is stripped of outer
Unicode white space, title-cased and passed once through the alias list, and
dense ids follow the order of first appearance. Predictions hold one pick per
participant and registered question (a form label that is a stored match id):
group questions are answered by the participant's group row, knockout
questions by the row of that tab whose raw `Nombre` equals the participant's
name. A question without an answer becomes `Pendiente`.

The plan never widens the sheet into one column per question. Every sheet row
is reduced to the answers of registered questions (long free-text comments
are dropped before any shuffle), cleaned and de-duplicated once. Three ways
then turn rows into picks: `validated_predictions` (the reload, after the form
rules passed) groups each participant's rows and expands its questions from a
small per-tab map; `submitted_predictions` (scoring) keeps only answered
questions; `candidate_predictions` (the rule checks before any refusal) lists
the answers of every sheet row, so duplicate answers stay visible as duplicate
rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolcast import settings as S
from poolcast.functions.names import clean_name
from poolcast.functions.timefmt import parse_form_day, parse_form_time
from poolcast.operators import checks
from poolcast.operators.ordering import number_rows
from poolcast.schemas import BALLOTS
from poolcast.session import sized

NULL_NAME = "null_name"
LONG_NAME = "long_name"
REPEATED_NAME = "repeated_name"
LABEL_IN_TWO_TABS = "label_in_two_tabs"
LONG_PICK = "long_pick"


@dataclass(frozen=True)
class FormOptions:
    group_tab: str = S.GROUP_TAB
    group_fixes: tuple[tuple[str, str], ...] = tuple(S.GROUP_PICK_FIXES.items())
    max_text: int = S.TEXT_LEN


DEFAULT = FormOptions()


@dataclass(frozen=True)
class Question:
    tab: str
    col_pos: int
    label: str


def distinct_sheet_rows(form_rows: DataFrame) -> DataFrame:
    """Landed copies of a sheet row share (tab, row_pos) and are identical."""
    return form_rows.dropDuplicates(["tab", "row_pos"])


# ---- cells ------------------------------------------------------------------

def form_cells(form_rows: DataFrame, form_headers: DataFrame) -> DataFrame:
    """One cell per distinct sheet row and header question of its tab.

    A list shorter than the header gives null; '' and any text stay as they are.
    """
    headers = (form_headers.select("tab", "col_pos", "label").distinct())
    rows = distinct_sheet_rows(form_rows).select("tab", "row_pos", "picks")
    return rows.join(headers, "tab").select("tab", "row_pos", "col_pos", "label",
                                            F.get(F.col("picks"), F.col("col_pos")).alias("cell"))


def unregistered_columns(form_headers: DataFrame, matches: DataFrame) -> DataFrame:
    """Questions whose answers are discarded: labels that are not stored match ids."""
    ids = matches.select(F.col("forms_match_id").alias("label"))
    return form_headers.join(ids, "label", "left_anti").select("tab", "col_pos", "label")


def registered_questions(form_headers: DataFrame, matches: DataFrame) -> list[Question]:
    """Questions whose label is a stored match id, in (tab, col_pos) order (a small list)."""
    ids = matches.select(F.col("forms_match_id").alias("label"))
    rows = (form_headers.join(ids, "label", "left_semi").select("tab", "col_pos", "label")
            .distinct().orderBy("tab", "col_pos").collect())
    return [Question(r.tab, r.col_pos, r.label) for r in rows]


# ---- names ------------------------------------------------------------------

def dedup_aliases(name_aliases: DataFrame) -> DataFrame:
    return name_aliases.dropDuplicates(["alias"])


def _group_rows(form_rows: DataFrame, opts: FormOptions) -> DataFrame:
    return form_rows.where(F.col("tab") == opts.group_tab)


def named_group_rows(form_rows: DataFrame, name_aliases: DataFrame, opts: FormOptions = DEFAULT,
                     keep: list[str] | None = None) -> DataFrame:
    """Group-tab rows with `name` (cleaned, one alias hop) and `aliased`.

    `keep` lists the extra input columns to carry; only those are shuffled.
    """
    cols = ["tab", "row_pos", "nombre"] + [c for c in (keep or []) if c not in ("tab", "row_pos", "nombre")]
    rows = _group_rows(form_rows, opts).select(*cols).withColumn("_clean", clean_name(F.col("nombre")))
    aliases = dedup_aliases(name_aliases).select(F.col("alias").alias("_clean"), F.col("canonical"))
    joined = rows.join(aliases, "_clean", "left")
    return (joined.withColumn("name", F.coalesce("canonical", "_clean"))
            .withColumn("aliased", F.col("canonical").isNotNull())
            .drop("canonical", "_clean"))


def name_cleaning(form_rows: DataFrame, name_aliases: DataFrame, opts: FormOptions = DEFAULT) -> DataFrame:
    """Audit per distinct group sheet row: raw text, cleaned name, alias applied."""
    named = named_group_rows(form_rows, name_aliases, opts)
    return named.dropDuplicates(["row_pos"]).select("row_pos", "nombre", "name", "aliased")


def alias_usage(form_rows: DataFrame, name_aliases: DataFrame, opts: FormOptions = DEFAULT) -> DataFrame:
    """Per distinct alias: the distinct group sheet rows whose title-cased name equals it."""
    cleaned = (_group_rows(form_rows, opts).select("row_pos", clean_name(F.col("nombre")).alias("alias"))
               .groupBy("alias").agg(F.countDistinct("row_pos").alias("hits")))
    return (dedup_aliases(name_aliases).join(cleaned, "alias", "left")
            .select("alias", "canonical", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


def roster(form_rows: DataFrame, name_aliases: DataFrame, opts: FormOptions = DEFAULT) -> DataFrame:
    """Distinct cleaned names with their first row, last row and number of sheet rows."""
    named = named_group_rows(form_rows, name_aliases, opts)
    return named.groupBy("name").agg(F.min("row_pos").alias("first_pos"), F.max("row_pos").alias("last_pos"))


def load_participants(form_rows: DataFrame, name_aliases: DataFrame, opts: FormOptions = DEFAULT) -> DataFrame:
    """Participants: distinct cleaned names, ids 0, 1, 2, ... by first appearance."""
    ranked = number_rows(roster(form_rows, name_aliases, opts), [F.col("first_pos"), F.col("name")],
                         "participant_id", start=0)
    return ranked.select(F.col("participant_id").cast("int"), "name")


def lost_knockout_rows(form_rows: DataFrame, name_aliases: DataFrame, opts: FormOptions = DEFAULT) -> DataFrame:
    """Knockout sheet rows whose raw name equals no participant name (dropped silently)."""
    names = roster(form_rows, name_aliases, opts).select(F.col("name").alias("nombre"))
    ko = distinct_sheet_rows(form_rows.where(F.col("tab") != opts.group_tab).select("tab", "row_pos", "nombre"))
    return ko.join(names.hint("merge"), "nombre", "left_anti").select("tab", "row_pos", "nombre")


def recover_knockout_rows(form_rows: DataFrame, name_aliases: DataFrame, questions: list[Question],
                          outcomes: DataFrame, opts: FormOptions = DEFAULT) -> DataFrame:
    """Lost knockout rows that belong to a participant once their name is cleaned like a group name.

    `picks` and `points` are what each row would restore. `conflict` marks a
    row whose participant has another row in the same tab, lost or not.
    """
    participants = load_participants(form_rows, name_aliases, opts)
    names = participants.hint("merge")
    sheet = form_rows.where(F.col("tab") != opts.group_tab).select("tab", "row_pos", "nombre", "picks")
    rows = distinct_sheet_rows(sheet).withColumn("_clean", clean_name(F.col("nombre")))
    aliases = dedup_aliases(name_aliases).select(F.col("alias").alias("_clean"), "canonical")
    cleaned = rows.join(aliases, "_clean", "left").withColumn("_clean", F.coalesce("canonical", "_clean")).drop("canonical")
    as_typed = names.select(F.col("name").alias("nombre"), F.lit(True).alias("_kept"))
    placed = cleaned.join(as_typed, "nombre", "left")
    # A row that was never lost belongs to the name as typed; a lost one to the cleaned name.
    owner = F.when(F.col("_kept"), F.col("nombre")).otherwise(F.col("_clean"))
    owned = sized(placed.withColumn("name", owner).join(names, "name"), "knockout-rows-by-owner")
    shared = owned.groupBy("tab", "name").agg((F.count("*") > 1).alias("conflict"))
    lost = owned.where("_kept is null").join(shared, ["tab", "name"])

    results = {r.forms_match_id: r.spa_outcome for r in outcomes.select("forms_match_id", "spa_outcome").collect()}
    picks, points = F.lit(0), F.lit(0)
    for tab, asked in _by_tab(questions).items():
        cells = [(F.get("picks", F.lit(q.col_pos)), results.get(q.label)) for q in asked]
        given = sum((F.coalesce(c != S.PENDING, F.lit(False)).cast("int") for c, _ in cells), F.lit(0))
        right = sum((F.coalesce(c == r, F.lit(False)).cast("int") for c, r in cells if r is not None), F.lit(0))
        picks = F.when(F.col("tab") == tab, given).otherwise(picks)
        points = F.when(F.col("tab") == tab, right).otherwise(points)
    return lost.select("tab", "row_pos", "nombre", "participant_id", "name", picks.cast("long").alias("picks"),
                       points.cast("long").alias("points"), "conflict")


# ---- predictions ------------------------------------------------------------

def _fix(c: Column, fixes: tuple[tuple[str, str], ...]) -> Column:
    out = c
    for wrong, right in fixes:
        out = F.when(c == wrong, F.lit(right)).otherwise(out)
    return out


def _by_tab(questions: list[Question]) -> dict[str, list[Question]]:
    by_tab: dict[str, list[Question]] = {}
    for q in questions:
        by_tab.setdefault(q.tab, []).append(q)
    return by_tab


def answer_rows(form_rows: DataFrame, name_aliases: DataFrame, questions: list[Question],
                opts: FormOptions = DEFAULT, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct sheet row as (key, tab, row_pos, answers of registered questions).

    The key is the cleaned name for group rows and the raw name for knockout
    rows, which is how each is matched to a participant. Rows of tabs without
    registered questions are kept with no answers, since the name rules still
    apply to them. Answers travel as plain string arrays (free-text comments
    are dropped before the shuffle); labels are attached by position when the
    rows are exploded. `carry` names further columns of the sheet to keep.
    """
    by_tab = _by_tab(questions)
    none = F.array().cast("array<string>")

    def picked(tab_questions: list[Question], fix: bool) -> Column:
        cells = [F.get(F.col("picks"), F.lit(q.col_pos)) for q in tab_questions]
        return F.array(*[_fix(c, opts.group_fixes) if fix else c for c in cells])

    group_q = by_tab.get(opts.group_tab, [])
    answered = form_rows.withColumn("answers", picked(group_q, True) if group_q else none)
    named = named_group_rows(answered, name_aliases, opts, keep=["answers", *carry])
    group = named.select(F.col("name").alias("key"), "tab", "row_pos", *carry, "answers")
    ko_tabs = [t for t in by_tab if t != opts.group_tab]
    answers = none
    for t in ko_tabs:
        answers = F.when(F.col("tab") == t, picked(by_tab[t], False)).otherwise(answers)
    ko = form_rows.where(F.col("tab") != opts.group_tab).select(
        F.col("nombre").alias("key"), "tab", "row_pos", *carry, answers.alias("answers"))
    return group.unionByName(ko).dropDuplicates(["tab", "row_pos"])


def prepared_rows(form_rows: DataFrame, form_headers: DataFrame, name_aliases: DataFrame, matches: DataFrame,
                  opts: FormOptions = DEFAULT, carry: tuple[str, ...] = ()) -> tuple[list[Question], DataFrame]:
    """Registered questions and the answer rows, cleaned and de-duplicated once.

    The rows are written to the shared working folder, so validation, the
    roster and the predictions all read one copy instead of cleaning names and
    shuffling the sheet again for each. As Parquet, the few different answers
    take a small part of the room of an uncompressed checkpoint.
    """
    questions = registered_questions(form_headers, matches)
    return questions, sized(answer_rows(form_rows, name_aliases, questions, opts, carry), "answer-rows")


def _explode_answers(rows: DataFrame, questions: list[Question], keep: list[str]) -> DataFrame:
    by_tab = _by_tab(questions)
    if not by_tab:
        return rows.select(*keep, F.lit(None).cast("string").alias("label"),
                           F.lit(None).cast("string").alias("pick")).where(F.lit(False))
    tabs = list(by_tab)
    labels = reduce(lambda acc, t: acc.when(F.col("tab") == t, F.array(*[F.lit(q.label) for q in by_tab[t]])),
                    tabs[1:], F.when(F.col("tab") == tabs[0], F.array(*[F.lit(q.label) for q in by_tab[tabs[0]]])))
    carried = keep if "tab" in keep else [*keep, "tab"]
    return (rows.select(*carried, labels.alias("_labels"), F.posexplode("answers").alias("_i", "pick"))
            .select(*keep, F.element_at("_labels", F.col("_i") + 1).alias("label"), "pick"))


def _translate(picks: DataFrame, team_sheet: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    teams = (team_sheet.select(F.col("spa_team").alias("pick"), "eng_team"))
    translated = picks.join(teams, "pick", "left")
    eng = F.coalesce(F.col("eng_team"), F.when(F.col("pick") == S.DRAW_ES, F.lit(S.DRAW_EN)), F.lit(S.PENDING))
    return translated.select("participant_id", "name", "forms_match_id", eng.alias("eng_pred"),
                             F.coalesce(F.col("pick"), F.lit(S.PENDING)).alias("spa_pred"), *carry)


def submitted_predictions(participants: DataFrame, rows: DataFrame, team_sheet: DataFrame,
                          questions: list[Question], carry: tuple[str, ...] = ()) -> DataFrame:
    """The predictions whose pick is not pending, without building the full grid.

    Sheet rows are matched to participants by name at row level (about six
    rows per participant), then exploded; unanswered questions never become
    rows. Equals the full predictions minus the `Pendiente` rows. Columns of
    the sheet row named in `carry` stay with each of its picks.
    """
    roster = participants.select(F.col("name").alias("key"), "participant_id").hint("merge")
    named = rows.join(roster, "key", "inner")
    cells = _explode_answers(named.withColumnRenamed("key", "name"), questions, ["participant_id", "name", *carry])
    submitted = (cells.where(F.col("pick").isNotNull() & (F.col("pick") != S.PENDING))
                 .withColumnRenamed("label", "forms_match_id"))
    return _translate(submitted, team_sheet, carry)


def candidate_predictions(participants: DataFrame, rows: DataFrame, team_sheet: DataFrame,
                          questions: list[Question]) -> DataFrame:
    """Every participant x registered question, with the pick translated and filled.

    Duplicate answers (a repeated name) are kept as duplicate rows for the key
    checks to refuse; they never reach a published table. Sheet rows meet their
    participants before their answers are listed, and so do the tabs in which
    a participant has no row.
    """
    if len({q.label for q in questions}) < len(questions):
        return _grid_predictions(participants, rows, team_sheet, questions)
    by_tab = _by_tab(questions)
    names = participants.select(F.col("name").alias("key"), "participant_id").hint("merge")
    owned = rows.where(F.col("tab").isin(list(by_tab))).join(names, "key").withColumnRenamed("key", "name")
    given = _explode_answers(owned, questions, ["participant_id", "name"])
    tabs = owned.groupBy("participant_id").agg(F.collect_set("tab").alias("tabs"))
    asked = F.array(*[F.struct(F.lit(q.tab).alias("tab"), F.lit(q.label).alias("label")) for q in questions])
    absent = F.filter(asked, lambda q: ~F.coalesce(F.array_contains("tabs", q["tab"]), F.lit(False))) if questions else None
    picks = given if absent is None else given.unionByName(
        participants.join(tabs.hint("merge"), "participant_id", "left").select("participant_id", "name", F.explode(absent).alias("q"))
        .select("participant_id", "name", F.col("q.label").alias("label"), F.lit(None).cast("string").alias("pick")))
    return _translate(picks.withColumnRenamed("label", "forms_match_id"), team_sheet)


def _grid_predictions(participants: DataFrame, rows: DataFrame, team_sheet: DataFrame, questions: list[Question]) -> DataFrame:
    """`candidate_predictions` for sheets that ask a question in two tabs, where each answer counts for both."""
    grid = participants.select("participant_id", "name", F.explode(F.array(*[F.lit(q.label) for q in questions])).alias("forms_match_id"))
    answers = _explode_answers(rows, questions, ["key"]).select(F.col("key").alias("name"), F.col("label").alias("forms_match_id"), "pick")
    # Both sides grow with the participants: never broadcast (size estimates ignore the explode).
    return _translate(grid.join(answers.hint("merge"), ["name", "forms_match_id"], "left"), team_sheet)


def validated_predictions(participants: DataFrame, rows: DataFrame, team_sheet: DataFrame,
                          questions: list[Question]) -> DataFrame:
    """One row per participant with its picks for all registered questions, for rows that passed the form rules.

    With no repeated names and no question in two tabs, a participant has at
    most one row per tab. Sheet rows are joined to participants once (about
    six rows per participant) and grouped by name on the join's own
    partitioning; the picks are then listed from the small tab -> answers map,
    so the participant x question grid is never shuffled. Candidates for the
    rule checks, which must keep duplicates visible, use
    `candidate_predictions` instead.
    """
    roster = participants.select(F.col("name").alias("key"), "participant_id").hint("merge")
    per_name = (rows.join(roster, "key", "inner").groupBy("key")
                .agg(F.first("participant_id").alias("participant_id"),
                     F.map_from_entries(F.collect_list(F.struct("tab", "answers"))).alias("by_tab")))
    if not questions:
        return participants.select("participant_id", F.array().cast(BALLOTS["picks"].dataType).alias("picks"))
    slots = F.array(*[F.struct(F.lit(q.label).alias("label"), F.lit(q.tab).alias("tab"), F.lit(i).alias("at"))
                      for t, qs in _by_tab(questions).items() for i, q in enumerate(qs)])

    def without_team(spa: Column) -> Column:
        return F.when(spa == S.DRAW_ES, S.DRAW_EN).otherwise(S.PENDING)

    # One small map for all rows. A team listed twice gives two predictions, which the key check refuses.
    english = (team_sheet.where("spa_team is not null").groupBy("spa_team")
               .agg(F.collect_list(F.coalesce("eng_team", without_team(F.col("spa_team")))).alias("names"))
               .agg(F.map_from_entries(F.collect_list(F.struct("spa_team", "names"))).alias("english")))

    def predictions(slot: Column) -> Column:
        pick = F.get(F.col("by_tab")[slot["tab"]], slot["at"])
        return F.transform(F.coalesce(F.col("english")[pick], F.array(without_team(pick))), lambda eng: F.struct(
            slot["label"].alias("forms_match_id"), eng.alias("eng_pred"), F.coalesce(pick, F.lit(S.PENDING)).alias("spa_pred")))

    return (per_name.crossJoin(F.broadcast(english))
            .select("participant_id", F.flatten(F.transform(slots, predictions)).alias("picks")))


def answer_fates(form_rows: DataFrame, unregistered: DataFrame, rows: DataFrame, questions: list[Question],
                 outcomes: DataFrame, teams: DataFrame, opts: FormOptions = DEFAULT) -> DataFrame:
    """What became of every answer on the sheet: the number of answers per tab and fate.

    `rows` are the prepared answer rows. An answer gets the first fate that
    applies: its question is no stored match, its row belongs to no
    participant, the pick is pending, blank, no team at all or a team that does
    not play, the match is open, or the pick is right or wrong.
    """
    columns = sized(unregistered.groupBy("tab").agg(F.collect_set("col_pos").alias("columns")))
    given = F.size(F.filter("columns", lambda c: F.get("picks", c).isNotNull()))
    # Only the counts are shuffled, not the long comments that most of these answers are.
    unasked = (form_rows.join(columns, "tab").select("tab", "row_pos", given.alias("given")).dropDuplicates(["tab", "row_pos"])
               .groupBy("tab").agg(F.sum("given").alias("answers")).where("answers > 0")
               .select("tab", F.lit("unregistered").alias("fate"), "answers"))

    names = participants_from_rows(rows, opts).select(F.col("name").alias("key"), F.lit(True).alias("known")).hint("merge")
    cells = _explode_answers(rows.join(names, "key", "left"), questions, ["tab", "known"]).where("pick is not null")
    matches = sized(outcomes.select(F.col("forms_match_id").alias("label"), "spa_home_team", "spa_away_team", "spa_outcome"))
    spelled = sized(teams.select(F.col("spa_team").alias("pick"), F.lit(True).alias("team")).distinct())
    pick = F.col("pick")
    plays = pick.eqNullSafe(F.col("spa_home_team")) | pick.eqNullSafe(F.col("spa_away_team"))
    fate = (F.when(F.col("known").isNull(), "lost_name").when(pick == S.PENDING, "pending").when(pick == "", "blank")
            .when(F.col("team").isNull() & (pick != S.DRAW_ES), "unknown").when(F.col("team") & ~plays, "off_fixture")
            .when(F.col("spa_outcome").isNull(), "open").when(pick == F.col("spa_outcome"), "right").otherwise("wrong"))
    asked = (cells.join(matches, "label", "left").join(spelled, "pick", "left")
             .groupBy("tab", fate.alias("fate")).agg(F.count("*").alias("answers")))
    return unasked.unionByName(asked)


@dataclass
class PredictionLoad:
    """The candidate participants and predictions of one reload, before any refusal."""

    participants: DataFrame
    predictions: DataFrame  # carries `name` next to the stored columns
    submitted: DataFrame  # the predictions that are not pending, built without the full grid
    questions: list[Question]


def participants_from_rows(rows: DataFrame, opts: FormOptions = DEFAULT) -> DataFrame:
    """Participants from answer rows: distinct group names numbered by first appearance."""
    first = (rows.where(F.col("tab") == opts.group_tab).groupBy(F.col("key").alias("name"))
             .agg(F.min("row_pos").alias("first_pos")))
    ranked = number_rows(first, [F.col("first_pos"), F.col("name")], "participant_id", start=0)
    return ranked.select(F.col("participant_id").cast("int"), "name")


def build_predictions(form_rows: DataFrame, form_headers: DataFrame, name_aliases: DataFrame,
                      team_sheet: DataFrame, matches: DataFrame, opts: FormOptions = DEFAULT,
                      prepared: tuple[list[Question], DataFrame] | None = None) -> PredictionLoad:
    questions, rows = prepared or prepared_rows(form_rows, form_headers, name_aliases, matches, opts)
    participants = participants_from_rows(rows, opts)
    return PredictionLoad(participants, candidate_predictions(participants, rows, team_sheet, questions),
                          submitted_predictions(participants, rows, team_sheet, questions), questions)


def predictions_table(load: PredictionLoad) -> DataFrame:
    return load.predictions.select("participant_id", "forms_match_id", "eng_pred", "spa_pred")


# ---- validation -------------------------------------------------------------

def validate_forms(form_rows: DataFrame, form_headers: DataFrame, name_aliases: DataFrame,
                   matches: DataFrame, opts: FormOptions = DEFAULT,
                   prepared: tuple[list[Question], DataFrame] | None = None) -> DataFrame:
    """Every condition that makes the predictions reload refuse to write."""
    if prepared is None:
        questions = registered_questions(form_headers, matches)
        prepared = questions, answer_rows(form_rows, name_aliases, questions, opts)
    questions, rows = prepared
    return form_violations(rows, questions, opts)


def form_violations(rows: DataFrame, questions: list[Question], opts: FormOptions = DEFAULT) -> DataFrame:
    """The form rules over de-duplicated answer rows.

    Only counting aggregations run here (no per-name collection), so a name
    that repeats on a third of all rows costs no more than any other.
    """
    spark = rows.sparkSession
    out = "rule string, tab string, detail string, rows bigint"
    is_group = F.col("tab") == opts.group_tab
    per_name = rows.where(is_group).groupBy("tab", "key").agg(F.count("*").alias("rows"))
    null_name = (per_name.where(F.col("key").isNull())
                 .select(F.lit(NULL_NAME).alias("rule"), "tab", F.lit(None).cast("string").alias("detail"), "rows"))
    long_name = (per_name.where(F.char_length("key") > opts.max_text)
                 .select(F.lit(LONG_NAME).alias("rule"), "tab", F.col("key").alias("detail"), "rows"))
    repeated_group = (per_name.where(F.col("key").isNotNull() & (F.col("rows") > 1))
                      .select(F.lit(REPEATED_NAME).alias("rule"), "tab", F.col("key").alias("detail"), "rows"))
    repeated_ko = (rows.where(~is_group).groupBy("tab", "key").agg(F.count("*").alias("rows"))
                   .where(F.col("rows") > 1)
                   .select(F.lit(REPEATED_NAME).alias("rule"), "tab", F.col("key").alias("detail"), "rows"))
    tabs_per_label: dict[str, set[str]] = {}
    for q in questions:
        tabs_per_label.setdefault(q.label, set()).add(q.tab)
    two_tabs = spark.createDataFrame([(LABEL_IN_TWO_TABS, None, label, len(tabs))
                                      for label, tabs in sorted(tabs_per_label.items()) if len(tabs) > 1], out)
    long_pick = (_explode_answers(rows, questions, ["tab", "row_pos"])
                 .where(F.char_length("pick") > opts.max_text)
                 .groupBy("tab", "pick").agg(F.countDistinct("row_pos").alias("rows"))
                 .select(F.lit(LONG_PICK).alias("rule"), "tab", F.col("pick").alias("detail"), "rows"))
    frames = [null_name, long_name, repeated_group, repeated_ko, two_tabs, long_pick]
    return reduce(DataFrame.unionByName, frames).select(
        *[F.col(c.split()[0]).cast(c.split()[1]) for c in out.split(", ")])


PARTICIPANT_RULES = checks.Rules(["participant_id"], ["participant_id", "name"], {"name": S.TEXT_LEN})


def prediction_rules(participants: DataFrame, matches: DataFrame) -> checks.Rules:
    return checks.Rules(
        ["participant_id", "forms_match_id"], ["participant_id", "forms_match_id", "eng_pred", "spa_pred"],
        {"forms_match_id": S.MATCH_ID_LEN, "eng_pred": S.TEXT_LEN, "spa_pred": S.TEXT_LEN},
        {"participant_id": participants.select("participant_id"), "forms_match_id": matches.select("forms_match_id")},
        few="forms_match_id")


def participant_violations(participants: DataFrame) -> DataFrame:
    return checks.violations(participants, "participants", PARTICIPANT_RULES)


def prediction_violations(predictions: DataFrame, participants: DataFrame, matches: DataFrame) -> DataFrame:
    return checks.violations(predictions, "predictions", prediction_rules(participants, matches))


# ---- submission reports -----------------------------------------------------

def duplicate_form_copies(form_rows: DataFrame) -> DataFrame:
    """Sheet rows the landing delivered more than once, with the number of copies."""
    return (form_rows.groupBy("tab", "row_pos").agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def email_submissions(form_rows: DataFrame) -> DataFrame:
    """Distinct sheet rows and distinct raw names per submitting account."""
    rows = distinct_sheet_rows(form_rows.where(F.col("email").isNotNull()).select("tab", "row_pos", "email", "nombre"))
    return rows.groupBy("email").agg(F.count("*").alias("sheet_rows"), F.countDistinct("nombre").alias("names"))


def approx_distinct_respondents(form_rows: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null emails (relative error ~rsd)."""
    return form_rows.agg(F.approx_count_distinct("email", rsd).cast("double").alias("respondents"))


def submissions_by_day(form_rows: DataFrame, organizer: str = S.ORGANIZER_EMAIL) -> DataFrame:
    """Distinct submissions per tab and local calendar day (null when unreadable)."""
    rows = distinct_sheet_rows(form_rows.select("tab", "row_pos", "submitted_at", "email"))
    return (rows.groupBy("tab", parse_form_day(F.col("submitted_at")).alias("day"))
            .agg(F.count("*").alias("submissions"),
                 F.count(F.when(F.col("email") == organizer, True)).alias("organizer")))


def late_form_rows(form_rows: DataFrame, form_headers: DataFrame, matches: DataFrame) -> DataFrame:
    """Submissions made after the first stored kick-off among their tab's questions."""
    deadlines = (form_headers.join(matches.select(F.col("forms_match_id").alias("label"), "date"), "label")
                 .groupBy("tab").agg(F.min("date").alias("deadline")))
    rows = distinct_sheet_rows(form_rows.select("tab", "row_pos", "nombre", "submitted_at"))
    return (rows.join(sized(deadlines), "tab")
            .select("tab", "row_pos", "nombre", parse_form_time(F.col("submitted_at")).alias("submitted_utc"),
                    "deadline")
            .where(F.col("submitted_utc") > F.col("deadline")))


# DuckDB check of `duplicate_form_copies`.
DUPLICATE_FORM_COPIES_SQL = """
SELECT tab, row_pos, count(*) AS copies FROM form_rows GROUP BY tab, row_pos HAVING count(*) > 1
"""

# DuckDB check of `email_submissions`.
EMAIL_SUBMISSIONS_SQL = """
WITH rows AS (SELECT DISTINCT ON (tab, row_pos) tab, row_pos, email, nombre FROM form_rows
              WHERE email IS NOT NULL)
SELECT email, count(*) AS sheet_rows, count(DISTINCT nombre) AS names FROM rows GROUP BY email
"""

# DuckDB check of `form_cells` (list positions count from 1 in DuckDB).
FORM_CELLS_SQL = """
WITH rows AS (SELECT DISTINCT ON (tab, row_pos) tab, row_pos, picks FROM form_rows)
SELECT r.tab, r.row_pos, h.col_pos, h.label,
       CASE WHEN h.col_pos < len(r.picks) THEN r.picks[h.col_pos + 1] END AS cell
FROM rows r JOIN form_headers h ON h.tab = r.tab
"""

# DuckDB check of `submissions_by_day`.
SUBMISSIONS_BY_DAY_SQL = """
WITH rows AS (SELECT DISTINCT ON (tab, row_pos) tab, row_pos, submitted_at, email FROM form_rows)
SELECT tab, CAST(try_strptime(submitted_at, '%d/%m/%Y %H:%M:%S') AS DATE) AS day,
       count(*) AS submissions, count(*) FILTER (WHERE email = 'quiniela.admin@example.org') AS organizer
FROM rows GROUP BY ALL
"""

# DuckDB check of `unregistered_columns`; the stored-match statement comes from the schedule load.
UNREGISTERED_COLUMNS_SQL = """
SELECT tab, col_pos, label FROM form_headers WHERE label NOT IN (SELECT forms_match_id FROM stored)
"""
