"""Text reports: rendering from typed results, a text sink, and mining stored reports.

Rendering turns result tables into one text per run, audited file or pair.
Mining reads the stored reports of the run history back into typed tables, as
a backfill for runs whose metrics exist only as report text.

Stored reports use this layout (values are examples)::

    =====================================
    MODO: PARALELO
    =====================================

    ⏱️  Tiempo total: 120 ms
    ✅ Exitosos: 1
    ❌ Errores:   1

    Resultados por archivo:
    [ventas.csv] - CSV
    ═══════════════════════════════
    • Estado: éxito
    • Registros válidos: 30
    • Productos únicos: 15
    • Ventas totales: $24399.93
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fileintake.functions.numbers import round_ratio
from fileintake.functions.text import count_literal, utrim
from fileintake.operators.history import listed_files
from fileintake.operators.logs import LEVELS
from fileintake.operators.results import ERROR_MESSAGES

# Status words printed in stored blocks, and the markers counted when mining.
STATUS_WORDS = {"success": "éxito", "partial": "parcial", "error": "error"}
MARK_SUCCESS = "• Estado: éxito"
MARK_ERROR = "• Estado: error"
MARK_PARTIAL = "• Estado: parcial"
# Mode names printed in the stored header.
MODE_WORDS = {"sequential": "SECUENCIAL", "parallel": "PARALELO", "benchmark": "BENCHMARK"}
# What the audit report advises, by kind of file and outcome.
ADVICE = {
    "csv_ok": "Every sale can be used as delivered.",
    "csv_bad": "Correct the rejected sales at their origin and send the file again.",
    "log_ok": "Every entry follows the expected layout.",
    "log_bad": "Check the program that writes this log: some entries break the layout.",
    "log_empty": "Nothing was logged; ask whether the upload was cut short.",
    "json_ok": "The document can be used as delivered.",
    "json_syntax": "The text is not JSON; export the document again.",
    "json_shape": "The text is JSON but lacks the expected user and session lists.",
}
RULE = "═══════════════════════════════"
BANNER = "====================================="
DASHES = "-" * 80


def _s(c) -> Column:
    return F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(""))


def _lines(*parts: Column) -> Column:
    return F.concat_ws("\n", *parts)


def _reason(c: Column) -> Column:
    msg = F.lit("desconocido")
    for cls, text in reversed(list(ERROR_MESSAGES.items())):
        msg = F.when(c == cls, F.lit(text)).otherwise(msg)
    return msg


def stored_block() -> Column:
    """One file's block in the stored layout, from a graded result row."""
    name = _s("file_name")
    word = F.coalesce(
        *[F.when(F.col("status") == k, F.lit(v)) for k, v in STATUS_WORDS.items()], F.lit("error")
    )
    head = lambda kind: [F.concat(F.lit("["), name, F.lit(f"] - {kind}")), F.lit(RULE), F.concat(F.lit("• Estado: "), word)]
    csv = _lines(
        *head("CSV"),
        F.concat(F.lit("• Registros válidos: "), _s("valid_records")),
        F.concat(F.lit("• Productos únicos: "), _s("unique_products")),
        F.concat(F.lit("• Ventas totales: $"), _s("total_sales")),
    )
    js = _lines(
        *head("JSON"),
        F.concat(F.lit("• Total usuarios: "), _s("total_users")),
        F.concat(F.lit("• Usuarios activos: "), _s("active_users")),
        F.concat(F.lit("• Total sesiones: "), _s("total_sessions")),
    )
    levels = [F.concat(F.lit(f"    {lv}:" + " " * (6 - len(lv))), _s(f"n_{lv.lower()}")) for lv in LEVELS]
    log = _lines(
        *head("LOG"),
        F.concat(F.lit("• Total líneas: "), _s("total_lines")),
        F.lit("• Distribución:"),
        *levels,
    )
    err = _lines(
        F.concat(F.lit("["), name, F.lit("] - ERROR")),
        F.lit(RULE),
        F.lit("• Estado: error"),
        F.concat(F.lit("• Razón: "), _reason(F.col("error_class"))),
    )
    t = F.col("file_type")
    return (
        F.when(F.col("status") == "error", err)
        .when(t == "csv", csv)
        .when(t == "json", js)
        .when(t == "log", log)
        .otherwise(err)
    )


def folder_block() -> Column:
    """One file's line group in the English folder layout."""
    name = _s("file_name")
    t = F.col("file_type")
    csv = F.concat(
        F.lit("  "), name, F.lit(": valid records "), _s("valid_records"), F.lit(", unique products "),
        _s("unique_products"), F.lit(", total sales $"), _s("total_sales"),
    )
    js = F.concat(
        F.lit("  "), name, F.lit(": users "), _s("total_users"), F.lit(", active "), _s("active_users"),
        F.lit(", sessions "), _s("total_sessions"),
    )
    lv = F.concat_ws(", ", *[F.concat(F.lit(f"{x} "), _s(f"n_{x.lower()}")) for x in LEVELS])
    log = F.concat(F.lit("  "), name, F.lit(": lines "), _s("total_lines"), F.lit(" ("), lv, F.lit(")"))
    partial = F.when(F.col("status") == "partial", F.lit(" [partial]")).otherwise(F.lit(""))
    body = F.when(t == "csv", csv).when(t == "json", js).when(t == "log", log).otherwise(F.concat(F.lit("  "), name))
    return F.concat(body, partial)


def _sorted_join(block: Column, sep: str, *keys: str) -> Column:
    items = F.array_sort(F.collect_list(F.struct(*[F.col(k) for k in keys], block.alias("_b"))))
    return F.array_join(F.transform(items, lambda x: x["_b"]), sep)


def _stored_text(mode: Column, ms: Column) -> Column:
    """The stored report of a run from its counts (_n, _s) and joined blocks (_blocks)."""
    word = F.upper(mode)
    for name, printed in MODE_WORDS.items():
        word = F.when(mode == name, F.lit(printed)).otherwise(word)
    return F.concat(
        F.lit(f"{BANNER}\nMODO: "), word, F.lit(f"\n{BANNER}\n\n⏱️  Tiempo total: "), ms,
        F.lit(" ms\n✅ Exitosos: "), _s("_s"),
        F.lit("\n❌ Errores:   "), _s(F.col("_n") - F.col("_s")),
        F.lit("\n\nResultados por archivo:\n"), F.col("_blocks"), F.lit("\n"),
    )


def _stored_blocks(graded: DataFrame) -> DataFrame:
    return graded.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("status") == "success").alias("_s"),
        _sorted_join(stored_block(), "\n\n", "file_path", "file_id").alias("_blocks"),
    )


def timed_run_reports(graded: DataFrame, timings: DataFrame) -> DataFrame:
    """The stored report of each timed run (run_id, mode, total_ms): (run_id, report)."""
    timed = timings.select("run_id", "mode", "total_ms").join(_stored_blocks(graded), "run_id")
    return timed.select("run_id", _stored_text(F.col("mode"), _s("total_ms")).alias("report"))


def run_reports(graded: DataFrame, layout: str = "stored", mode: str = "parallel", total_time: int | None = None) -> DataFrame:
    """One text report per run from its graded file results: (run_id, report).

    ``stored`` is the history layout (Spanish; partial files count as errors);
    ``folder`` is the English layout grouped by type with an error list.
    Blocks are ordered by file path, then file id.
    """
    ms = F.lit("" if total_time is None else str(total_time))
    if layout == "stored":
        return _stored_blocks(graded).select("run_id", _stored_text(F.lit(mode), ms).alias("report"))
    if layout != "folder":
        raise ValueError(f"layout must be 'stored' or 'folder', not {layout!r}")
    type_rank = F.when(F.col("file_type") == "csv", 1).when(F.col("file_type") == "json", 2).when(
        F.col("file_type") == "log", 3
    ).otherwise(4)
    g = graded.withColumn("_rank", type_rank)
    ok = F.col("status") != "error"

    def section(kind: str, rank: int) -> Column:
        return _sorted_join(F.when(ok & (F.col("_rank") == rank), folder_block()), "\n", "_rank", "file_path", "file_id")

    err_line = F.when(~ok, F.concat(F.lit("  "), _s("file_name"), F.lit(": "), _reason(F.col("error_class"))))
    agg = g.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("status") == "success").alias("_s"),
        F.count_if(F.col("status") == "error").alias("_e"),
        *[F.count_if(F.col("file_type") == t).alias(f"_{t}") for t in ("csv", "json", "log")],
        section("CSV", 1).alias("_sec_csv"), section("JSON", 2).alias("_sec_json"), section("LOG", 3).alias("_sec_log"),
        _sorted_join(err_line, "\n", "file_path", "file_id").alias("_errors"),
    )
    rate = F.coalesce(round_ratio(F.col("_s") * 100, F.col("_n"), 1), F.lit(0.0))
    mode_text = f"{mode} mode"
    text = _lines(
        F.lit(f"Folder intake ({mode_text})"), F.lit(DASHES),
        F.concat(_s("_n"), F.lit(" files: "), _s("_csv"), F.lit(" csv, "), _s("_json"), F.lit(" json, "), _s("_log"), F.lit(" log")),
        F.concat(_s("_s"), F.lit(" without faults ("), rate.cast("string"), F.lit("%), "), _s("_e"), F.lit(" failed")),
        F.concat(F.lit("Took "), ms, F.lit(" ms")),
        F.lit("\nSales files"), F.col("_sec_csv"),
        F.lit("\nActivity files"), F.col("_sec_json"),
        F.lit("\nLog files"), F.col("_sec_log"),
        F.when(F.col("_e") > 0, F.concat(F.lit("\nFailed files\n"), F.col("_errors"))),
    )
    return agg.select("run_id", text.alias("report"))


def _capped(rejects: DataFrame, cap: int) -> DataFrame:
    """The first ``cap`` rejects of each file, joined in line order: (file_id, _rejects).

    ``rejects`` may hold copies.  Equal lines share a rank, so each task passes on no more than the first ``cap``
    lines of a file, and copies are removed from these few.
    """
    rank = F.dense_rank().over(Window.partitionBy("file_id").orderBy("line_no"))
    first = rejects.withColumn("_rank", rank).filter(F.col("_rank") <= cap).drop("_rank").distinct()
    item = F.concat(F.lit("  "), F.col("line_no").cast("string"), F.lit(": "), _s("message"), F.lit("\n     "), _s("excerpt"))
    return first.groupBy("file_id").agg(_sorted_join(item, "\n", "line_no").alias("_rejects"))


def _report_head(kind: str) -> list[Column]:
    return [F.concat(F.lit(f"Audit of {kind} "), _s("file_name"), F.lit(": "), _s("state")), F.lit(DASHES)]


def _share(count: str, pct: str, word: str) -> Column:
    return F.concat(_s(count), F.lit(f" {word} ("), _s(pct), F.lit("%)"))


def audit_reports(
    catalog: DataFrame,
    sales_quality: DataFrame,
    sales_rejects: DataFrame,
    log_quality: DataFrame,
    log_rejects: DataFrame,
    activity_audit: DataFrame,
    json_errors: DataFrame,
    cap: int = 20,
) -> DataFrame:
    """One text per audited file: statistics, the first ``cap`` rejects in line order, a recommendation.

    The full quarantine stays in the reject tables; the cap only bounds the text.  ``json_errors`` says what is
    wrong with documents that are no JSON, and where (``activity_error_positions``).
    """
    names = catalog.select("file_id", "file_name")
    rejected = F.when(F.col("_rejects").isNotNull(), F.concat(F.lit("\nRejected lines\n"), F.col("_rejects")))
    more = F.when(
        F.col("invalid_lines") > cap,
        F.concat(F.lit(f"  The first {cap} of "), _s("invalid_lines"), F.lit("; the reject table holds all.")),
    )
    figures = [_share("valid_lines", "valid_pct", "accepted"), _share("invalid_lines", "invalid_pct", "rejected")]

    def advice(default: str, *cases: tuple[Column, str]) -> Column:
        text = F.lit(ADVICE[default])
        for condition, key in reversed(cases):
            text = F.when(condition, F.lit(ADVICE[key])).otherwise(text)
        return F.concat(F.lit("\nAdvice: "), text, F.lit("\n"))

    sq = sales_quality.join(names, "file_id").join(_capped(sales_rejects, cap), "file_id", "left")
    csv_text = _lines(
        *_report_head("sales file"),
        F.concat(_s("total_lines"), F.lit(" lines, "), _s("blank_lines"), F.lit(" of them blank")), *figures,
        rejected, more, advice("csv_ok", (F.col("invalid_lines") > 0, "csv_bad")),
    )
    lq = log_quality.join(names, "file_id").join(_capped(log_rejects, cap), "file_id", "left")
    levels = [F.concat(F.lit(f"{lv} "), _s(f"n_{lv.lower()}")) for lv in LEVELS]
    log_text = _lines(
        *_report_head("log"),
        F.concat(_s("total_lines"), F.lit(" entries")), *figures,
        F.concat(F.lit("By level: "), F.concat_ws(", ", *levels)),
        rejected, more, advice("log_ok", (F.col("total_lines") == 0, "log_empty"), (F.col("invalid_lines") > 0, "log_bad")),
    )
    aa = activity_audit.join(names, "file_id").join(json_errors, "file_id", "left")
    place = F.concat(F.lit(": "), F.col("message"), F.lit(" (line "), _s("line"), F.lit(", column "), _s("column"), F.lit(")"))
    good_doc = _lines(
        F.concat(F.lit("Keys: "), F.array_join("root_keys", ", ")),
        F.concat(_s("users"), F.lit(" users, "), _s("active_users"), F.lit(" active; "), _s("sessions"), F.lit(" sessions")),
    )
    json_text = _lines(
        *_report_head("activity file"),
        F.when(F.col("state") == "success", good_doc).otherwise(F.concat(F.lit("Fault: "), _s("error_class"), _s(place))),
        advice("json_ok", (F.col("error_class") == "syntax", "json_syntax"), (F.col("error_class") == "shape", "json_shape")),
    )
    return (
        sq.select("file_id", csv_text.alias("report"))
        .unionByName(lq.select("file_id", log_text.alias("report")))
        .unionByName(aa.select("file_id", json_text.alias("report")))
    )


def audit_run_reports(
    catalog: DataFrame, sales_quality: DataFrame, activity_audit: DataFrame, log_quality: DataFrame
) -> DataFrame:
    """The audit of each run as one text in the layout of stored reports: (run_id, files, successes, errors, report).

    Files that could not be audited are errors with a reason.  Partial files count as errors too.
    """
    def block(kind: str, *lines: tuple[str, Column]) -> Column:
        outcome = F.when(F.col("state") == "success", F.lit(STATUS_WORDS["success"])).otherwise(F.lit(STATUS_WORDS["error"]))
        return _lines(
            F.concat(F.lit("["), _s("file_name"), F.lit(f"] - {kind}")), F.lit(RULE), F.concat(F.lit("• Estado: "), outcome),
            *[F.concat(F.lit(label), value) for label, value in lines])

    def figure(name: str) -> Column:
        return F.coalesce(F.col(name).cast("string"), F.lit("0"))

    files = catalog.select("run_id", "file_id", "file_path", "file_name", "file_type", "problem")
    audited = [
        (sales_quality, block(
            "CSV", ("• Registros válidos: ", figure("valid_lines")), ("• Registros inválidos: ", figure("invalid_lines")),
            ("• Total líneas: ", figure("total_lines")), ("• Éxito: ", F.concat(figure("valid_pct"), F.lit("%"))))),
        (activity_audit, block(
            "JSON", ("• Total usuarios: ", figure("users")), ("• Usuarios activos: ", figure("active_users")), ("• Total sesiones: ", figure("sessions")))),
        (log_quality, block(
            "LOG", ("• Líneas válidas: ", figure("valid_lines")), ("• Líneas inválidas: ", figure("invalid_lines")), ("• Total líneas: ", figure("total_lines")),
            *[(f"    {level}: ", figure(f"n_{level.lower()}")) for level in LEVELS])),
    ]
    failed = files.filter(F.col("problem").isNotNull()).withColumn("state", F.lit("error"))
    blocks = [failed.select("run_id", "file_path", "file_id", "state", block("ERROR", ("• Razón: ", _reason(F.col("problem")))).alias("_b"))]
    blocks += [files.join(results, "file_id").select("run_id", "file_path", "file_id", "state", text.alias("_b")) for results, text in audited]
    runs = reduce(DataFrame.unionByName, blocks).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"), F.count_if(F.col("state") == "success").alias("successes"),
        _sorted_join(F.col("_b"), "\n\n", "file_path", "file_id").alias("_blocks"))
    errors = F.col("files") - F.col("successes")
    return runs.select("run_id", "files", "successes", errors.alias("errors"), F.concat(
        F.lit(f"{BANNER}\nAUDITORÍA\n{BANNER}\n\n✅ Exitosos: "), _s("successes"), F.lit("\n❌ Errores:   "), _s(errors),
        F.lit("\n\nResultados por archivo:\n"), F.col("_blocks"), F.lit("\n")).alias("report"))


def timing_text() -> Column:
    """The report of one row of ``compare_timings`` that also holds both durations."""
    verdict = (
        F.when(F.col("winner") == "tie", F.lit("Both runs took equally long."))
        .otherwise(F.concat(F.lit("The "), F.col("winner"), F.lit(" run ended "), _s(F.abs(F.col("difference_ms"))), F.lit(" ms earlier.")))
    )
    advice = (
        F.when(F.col("recommend_parallel"), F.lit("Process such files side by side."))
        .when(F.col("parallel_advantage"), F.lit("Processing such files side by side gains little."))
        .otherwise(F.lit("Process such files one after the other."))
    )
    return _lines(
        F.lit("Two ways to process the same files"), F.lit(DASHES),
        F.concat(F.lit("Sequential Mode: "), _s("sequential_ms"), F.lit(" ms")),
        F.concat(F.lit("Parallel Mode: "), _s("parallel_ms"), F.lit(" ms")),
        F.lit(DASHES), verdict,
        F.concat(F.lit("Speed-up "), _s("speedup"), F.lit(", time saved "), _s("percent_faster"), F.lit("%, gap "), _s("abs_percent"), F.lit("%")),
        F.concat(F.lit("Longer to shorter "), _s("sym_ratio"), F.lit(", gap of the longer "), _s("sym_percent"), F.lit("%")),
        advice,
    )


def comparison_reports(timings: DataFrame, runs: DataFrame) -> DataFrame:
    """One text per timing pair and per pair of runs: (kind, pair_id, report)."""
    t = timings.select(F.lit("timing").alias("kind"), "pair_id", timing_text().alias("report"))
    r = runs.select(
        F.lit("runs").alias("kind"),
        F.col("pair_no").alias("pair_id"),
        _lines(
            F.lit("RUN COMPARISON"), F.lit(DASHES),
            F.concat(F.lit("Run A "), _s("a_run"), F.lit(": "), _s("a_successes"), F.lit(" successes, "),
                     _s("a_errors"), F.lit(" errors, success rate "), _s("a_rate"), F.lit("%")),
            F.concat(F.lit("Run B "), _s("b_run"), F.lit(": "), _s("b_successes"), F.lit(" successes, "),
                     _s("b_errors"), F.lit(" errors, success rate "), _s("b_rate"), F.lit("%")),
            F.concat(F.lit("Success delta: "), _s("success_delta"), F.lit(", error delta: "), _s("error_delta")),
            F.concat(F.lit("Consistent results: "), F.when(F.col("consistent"), F.lit("yes")).otherwise(F.lit("no"))),
            F.concat(F.lit("Reliable (no errors): "), F.when(F.col("reliable"), F.lit("yes")).otherwise(F.lit("no"))),
        ).alias("report"),
    )
    return t.unionByName(r)


def export_reports(reports: DataFrame, key: str, path: str) -> None:
    """Write each report as a text file under ``path/<key>=<value>/``; the path must be new.

    Creating the files takes the time, not their few bytes, so the number of tasks follows the cores
    and each task moves its own files into place.
    """
    tasks = 4 * reports.sparkSession.sparkContext.defaultParallelism
    writer = reports.select(key, "report").repartition(tasks, key).write.mode("errorifexists").partitionBy(key)
    writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2").text(path)


def read_exported(spark, path: str) -> DataFrame:
    """Read exported reports back: one row per file with its key column and text."""
    return spark.read.text(path, wholetext=True).withColumnRenamed("value", "report")


# --- mining stored reports ------------------------------------------------------

def _sections() -> Column:
    """The files of a run's report (pos, file_name, section), cut from the report in the same row."""
    result = F.col("result")

    def cut(name: Column) -> Column:
        at = F.instr(result, F.concat(F.lit("["), name, F.lit("]")))
        return F.when(at > 0, utrim(F.substring_index(F.substring(result, at, F.lit(1 << 30)), "\n[", 1)))

    listed = F.transform(listed_files(), lambda name, i: F.struct(
        (i + 1).cast("long").alias("pos"), name.alias("file_name"), cut(name).alias("section")))
    text = F.lit(None).cast("string")
    single = F.array(F.struct(F.lit(1).cast("long").alias("pos"), text.alias("file_name"), text.alias("section")))
    return F.when(F.col("mode") == "benchmark", single).when(F.col("mode") != "benchmark", listed)


def _section_status(name: Column, section: Column) -> Column:
    """The outcome that a section states; a benchmark's only entry names no file and is a success."""
    return (
        F.when(name.isNull(), F.lit("success"))
        .when(section.contains(MARK_PARTIAL), F.lit("partial"))
        .when(section.isNull() | section.contains(MARK_ERROR), F.lit("error"))
        .otherwise(F.lit("success"))
    )


def report_sections(history: DataFrame) -> DataFrame:
    """One row per file listed in a run, with its block of the stored report and the outcome stated there."""
    cut = history.select("id", F.inline(_sections()))
    return cut.withColumn("status", _section_status(F.col("file_name"), F.col("section")))


def _num(section: Column, label: str, pattern: str = r"([0-9]+)") -> Column:
    return F.regexp_extract(section, label + r"\s*" + pattern, 1)


def _metrics() -> list[Column]:
    """The metrics printed in a section, chosen by the file's extension; NULL when absent."""
    name = F.substring_index(F.col("file_name"), "/", -1)
    ext = F.regexp_extract(name, r"(\.[^.]*)$", 1)

    def grab(kind: str, label: str, cast: str = "long", pattern: str = r"([0-9]+)") -> Column:
        v = _num(F.col("section"), label, pattern)
        return F.when((ext == kind) & (v != F.lit("")), v.try_cast(cast))

    return [
        grab(".csv", "Registros válidos:").alias("valid_records"),
        grab(".csv", "Productos únicos:").alias("unique_products"),
        grab(".csv", r"Ventas totales: \$", "double", r"([0-9.]+)").alias("total_sales"),
        grab(".json", "Total usuarios:").alias("total_users"),
        grab(".json", "Usuarios activos:").alias("active_users"),
        grab(".json", "Total sesiones:").alias("total_sessions"),
        grab(".log", "Total l[ií]neas:").alias("total_lines"),
        *[grab(".log", f"{lv}:").alias(f"n_{lv.lower()}") for lv in LEVELS],
    ]


def report_metrics(sections: DataFrame) -> DataFrame:
    """The metrics printed in each section that the report has."""
    return sections.filter(F.col("section").isNotNull()).select("id", "pos", *_metrics())


def report_outcomes(history: DataFrame) -> DataFrame:
    """Per stored run: outcomes by status markers (header as fallback) and by sections."""
    r = F.col("result")
    succ = count_literal(r, MARK_SUCCESS)
    errs = count_literal(r, MARK_ERROR) + count_literal(r, MARK_PARTIAL)
    header = r"(?s)✅ Exitosos: ([0-9]+).*?❌ Errores:\s*([0-9]+)"
    h_s = F.regexp_extract(r, header, 1).try_cast("long")
    h_e = F.regexp_extract(r, header, 2).try_cast("long")
    none = (succ == 0) & (errs == 0)
    graded = F.transform(_sections(), lambda s: _section_status(s["file_name"], s["section"]))
    counts = history.select(
        "id",
        F.when(none, F.coalesce(h_s, F.lit(0))).otherwise(succ).cast("long").alias("successes"),
        F.when(none, F.coalesce(h_e, F.lit(0))).otherwise(errs).cast("long").alias("errors"),
        F.coalesce(graded, F.array().cast("array<string>")).alias("_graded"),
    )
    sec_files = F.size("_graded").cast("long")
    sec_succ = F.size(F.filter("_graded", lambda s: s == "success")).cast("long")
    return counts.select(
        "id",
        (F.col("successes") + F.col("errors")).alias("total_files"),
        "successes",
        "errors",
        sec_files.alias("sec_files"),
        sec_succ.alias("sec_successes"),
        (sec_files - sec_succ).alias("sec_errors"),
    )


def _duration(text: Column, *labels: str) -> Column:
    """The number behind the first label (any case) that has one; a text such as '.5' is none."""
    def behind(label: str) -> Column:
        return F.regexp_extract(text, rf"(?i){label}\s*([0-9]+(?:\.[0-9]+)?|\.)", 1).try_cast("double")

    return F.coalesce(*map(behind, labels))


def report_timings(history: DataFrame) -> DataFrame:
    """Sequential and parallel durations printed in a report; English labels win over Spanish ones."""
    s = _duration(F.col("result"), "Sequential Mode:", "Secuencial:")
    p = _duration(F.col("result"), "Parallel Mode:", "Paralelo:")
    out = history.select("id", s.alias("sequential_ms"), p.alias("parallel_ms"))
    return out.filter(F.col("sequential_ms").isNotNull() & F.col("parallel_ms").isNotNull())


def report_backfill(sections: DataFrame) -> DataFrame:
    """Sections with their status and mined metrics: one typed row per (id, pos)."""
    return sections.select("id", "pos", "file_name", "status", *_metrics()).drop(*[f"n_{lv.lower()}" for lv in LEVELS])
