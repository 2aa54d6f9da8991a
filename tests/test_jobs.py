"""End-to-end tests for the jobs and CLI, from input text files to written reports.

The malformed lines in this file are synthetic test data.
"""

import pytest

from tests.frames import clique_edges, frame, rows
from trisketch import ItemRange, SketchShape
from trisketch.cli import main
from trisketch.jobs.frequencies import FrequencyJob, port_report_job
from trisketch.jobs.triangles import exact_triangle_job, load_edge_files, triangle_job
from trisketch.sources.edge_files import read_edge_lines, read_edges, write_edge_archive
from trisketch.sources.item_streams import get_source_options, open_feed

MESSY_VALID_LINES = ["1,2", "2,1", "1,2", " 2 , 3", "3,1,99", "3,3", "-7,1"]
STREAM = [1, 2, 2, 9, 5, 5, 3, "oops", 2, 5, 1, 6]
EXPECTED_REPORT = (12, 10, 5, pytest.approx(5 / 6), 0.24, 0.42)


def write_text_file(path, lines, newline="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), newline=newline)
    return str(path)


@pytest.fixture
def k5_file(tmp_path):
    return write_text_file(
        tmp_path / "k5.txt", [f"{u},{v}" for u, v in clique_edges(range(5))]
    )


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_read_edges_keeps_every_line(spark, tmp_path, newline):
    edges_df = read_edges(
        spark, write_text_file(tmp_path / "dirty.txt", MESSY_VALID_LINES, newline)
    )
    assert rows(edges_df.drop("dataset")) == [
        (-7, 1),
        (1, 2),
        (1, 2),
        (2, 1),
        (2, 3),
        (3, 1),
        (3, 3),
    ]


@pytest.mark.parametrize("line", ["u,v", "1", "1.0,2", ""])
def test_count_raises_on_malformed_line(spark, tmp_path, line):
    with pytest.raises(Exception, match="malformed edge line"):
        read_edges(spark, write_text_file(tmp_path / "bad.txt", ["1,2", line])).count()


def test_loads_or_quarantines_every_line_in_single_scan(spark, tmp_path):
    input_path = write_text_file(tmp_path / "mixed.txt", ["src,dst", "1,2", " ", "1,2"])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", input_path)
    edges_df, quarantine_df = load_edge_files(spark, input_path, f"{tmp_path}/loaded")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(input_path)) == 1
    assert rows(edges_df) == [(input_path, 1, 2)] * 2
    assert rows(quarantine_df) == [(input_path, " "), (input_path, "src,dst")]


def test_archive_round_trip_preserves_dataset_names_and_lines(spark, tmp_path):
    bom = "\N{BYTE ORDER MARK}"
    names = ["", "~", "~~", "a~", "_a", ".", " ", "%41"]
    names += ["__HIVE_DEFAULT_PARTITION__", "a._COPYING_", "%" * 64, "%" * 65]
    names += ["x" * 300, "x" * 301, "ü/" * 200]
    malformed_rows = [
        (name, line)
        for name in names
        for line in (f"{bom}1,2", f"\\{bom}", "\\1,2", "")
    ]
    lines_df = frame(
        spark,
        malformed_rows + [(name, "1,2") for name in names],
        "dataset string, line string",
    )
    write_edge_archive(lines_df.coalesce(1), f"{tmp_path}/archive")
    assert rows(read_edge_lines(spark, f"{tmp_path}/archive")) == rows(lines_df)
    edges_df, quarantine_df = load_edge_files(
        spark, f"{tmp_path}/archive", f"{tmp_path}/loaded"
    )
    assert len(list(tmp_path.glob("loaded/kind=edge/dataset=*"))) == len(names)
    assert rows(edges_df) == [(name, 1, 2) for name in sorted(names)]
    assert rows(quarantine_df) == sorted(malformed_rows)


def test_does_not_overwrite_existing_report(spark, tmp_path, k5_file):
    existing_file = write_text_file(tmp_path / "report" / "keep.txt", ["mine"])
    with pytest.raises(FileExistsError):
        exact_triangle_job(spark, k5_file, f"{tmp_path}/report")
    assert rows(spark.read.text(existing_file)) == [("mine",)]


@pytest.mark.parametrize("arguments", [(0, 1, 0), (2, 0, 1), (2, 1, 2)])
def test_rejects_invalid_arguments_before_reading_input(spark, arguments):
    with pytest.raises(ValueError):
        triangle_job(spark, *arguments, "no-such-input", "no-such-report")


def test_port_report(spark, tmp_path):
    events = [(1, None if item == "oops" else item) for item in STREAM] + [(2, 5)]
    arrivals_df = frame(spark, events, "port, item")
    report_path = f"{tmp_path}/report"
    report_df = port_report_job(
        arrivals_df, SketchShape(3, 4), ItemRange(1, 6), 3, 1, report_path
    )
    assert rows(report_df) == [EXPECTED_REPORT]


def test_streaming_job_stops_at_item_limit_and_ignores_later_input(spark, tmp_path):
    def run_job():
        job = FrequencyJob(
            spark, f"{tmp_path}/job", SketchShape(3, 4), ItemRange(1, 6), 3, 10
        )
        job.run(open_feed(spark, f"{tmp_path}/feed"), every="1 second")
        return job

    write_text_file(tmp_path / "feed" / "first.txt", STREAM)
    assert run_job().finished
    write_text_file(tmp_path / "feed" / "second.txt", STREAM)
    assert rows(run_job().write_report(f"{tmp_path}/report")) == [EXPECTED_REPORT]
    assert spark.streams.active == []


def test_tcp_feed_uses_socket_source(spark):
    # A fake host is safe here because the stream connects only when its query starts.
    address = "tcp://feed.invalid:8888"
    assert get_source_options(address) == (
        "socket",
        {"host": "feed.invalid", "port": "8888"},
    )
    lines_df = open_feed(spark, address)
    assert lines_df.isStreaming and lines_df.columns == ["line"]
    with pytest.raises(ValueError):
        get_source_options("tcp://feed.invalid")


@pytest.mark.parametrize(
    ("command", "figures"),
    [
        ("triangles 3 2 1", (10, 0, 3, 2, 10)),
        ("triangles 1 2 0", (10, 0, 1, 2, 10.0)),
        ("compare 1 3", (10, 0, 1, 3, 10.0, 10)),
        ("validate", (10, 0, 0, 0, 0, 10, 0, True)),
    ],
)
def test_graph_commands(spark, tmp_path, k5_file, capsys, command, figures):
    main([*command.split(), k5_file, "--output", f"{tmp_path}/out"])
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [(k5_file, *figures)]
    assert k5_file in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "figures"),
    [("triangles 3 2 1", (0,)), ("triangles 3 2 0", (0.0,)), ("compare 3 2", (0.0, 0))],
)
def test_empty_file_is_treated_as_empty_graph(spark, tmp_path, command, figures):
    empty_file = write_text_file(tmp_path / "empty.txt", [])
    main([*command.split(), empty_file, "--output", f"{tmp_path}/out"])
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [
        (empty_file, 0, 0, 3, 2, *figures)
    ]


def test_load_and_overlap_commands(spark, tmp_path, capsys):
    write_text_file(tmp_path / "dataset=a" / "edges.txt", ["1,2", "2,3", "src,dst"])
    write_text_file(tmp_path / "dataset=b" / "edges.txt", ["2,1", "3,1"])
    main(["load", str(tmp_path)])
    assert {"b\t3\t1", "a\tsrc,dst"} < set(capsys.readouterr().out.splitlines())
    main(["overlap", str(tmp_path)])
    assert "\na\tb\t1\t1\t1\t0\t0\t0\t1\n" in capsys.readouterr().out


def test_histograms_command_resumes_from_spool(spark, tmp_path, capsys):
    for feed_name in ("first", "second"):
        write_text_file(tmp_path / feed_name / "items.txt", STREAM)
        main(
            f"histograms 5 5 {tmp_path}/{feed_name} {tmp_path}/state --drain --spool".split()
        )
    assert "\n5\t6\t6\t2\t24\n" in capsys.readouterr().out


def test_frequencies_command(spark, tmp_path, capsys):
    write_text_file(tmp_path / "feed" / "items.txt", STREAM)
    main(
        f"frequencies 3 4 -5 6 3 {tmp_path}/feed --drain --output {tmp_path}/out".split()
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out/report")) == [EXPECTED_REPORT]
    top_items = rows(spark.read.parquet(f"{tmp_path}/out/top-items"))
    assert top_items == [(1, 5, 3, 5.0), (2, 2, 3, 4.0), (3, 1, 2, 5.0)]
    assert (
        f"depth=3 width=4 left=-5 right=6 k=3 feed={tmp_path}/feed"
        in capsys.readouterr().out
    )


def test_query_command_prints_all_rows_without_output_path(spark, sample_dir, capsys):
    main(["query", "top_k", sample_dir])
    stdout = capsys.readouterr().out
    assert "rank\titem\tfreq" in stdout and "\n100\t" in stdout


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("compare 2 1 /no/such/file", "no edge files"),
        ("frequencies 3 4 1 6 7 feed", "k is 7"),
    ],
)
def test_validation_failures_are_reported_as_usage_errors(
    spark, capsys, command, message
):
    with pytest.raises(SystemExit):
        main(command.split())
    assert message in capsys.readouterr().err
