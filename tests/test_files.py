"""File sources and sinks round-trip through a fresh temporary folder."""

from pyspark.sql import functions as F

from termsift.sources import lists as L
from termsift.sources import posts as P
from termsift.sources import sinks
from termsift.sources.corpus import lines_from_text_files, read_labeled_corpus


def test_term_lines_round_trip(spark, tmp_path):
    docs = spark.createDataFrame([(1, ["a", "bb"]), (2, []), (3, ["c"])], "doc_id long, terms array<string>")
    sinks.write_term_lines(docs, str(tmp_path / "lines"))
    back = sorted(r.terms for r in L.read_term_lines(spark, str(tmp_path / "lines")).collect())
    assert back == [[], ["a", "bb"], ["c"]]


def test_vocabulary_round_trip(spark, tmp_path):
    vocab = spark.createDataFrame([(2, "b", 0.5), (1, "a", 0.75), (3, "c", 0.25)],
                                  "rank int, term string, score double")
    sinks.write_vocabulary(vocab, str(tmp_path / "v"))
    back = [(r["rank"], r.term) for r in L.read_vocabulary_file(spark, str(tmp_path / "v")).orderBy("rank").collect()]
    assert back == [(1, "a"), (2, "b"), (3, "c")]


def test_matrix_csv_header_and_rows(spark, tmp_path):
    m = spark.createDataFrame([(1, "p", [0, 1]), (2, "n", [1, 0])], "doc_id long, label string, features array<int>")
    sinks.write_matrix_csv(m, ["Menu", "menu"], str(tmp_path / "m"))
    lines = [r.value for r in spark.read.text(str(tmp_path / "m")).collect()]
    assert lines[0] == "Menu,menu,class"
    files = [path.read_text().splitlines() for path in (tmp_path / "m").glob("part-*")]
    assert {rows[0] for rows in files if rows} == {lines[0]}
    assert sorted(row for rows in files for row in rows[1:]) == ["0,1,p", "1,0,n"]


def test_dump_folder_reads_only_pre_files(spark, tmp_path):
    root = tmp_path / "dumps"
    (root / "pre_dir").mkdir(parents=True)
    # Made-up dump lines for the test.
    (root / "pre_1.tsv").write_text("9001\tNone\tNone\tx\t1426604400000\tlunch menu\n9002\t1\t2\tx\t5\n")
    (root / "pre_0.tsv").write_text("")
    (root / "other.tsv").write_text("9003\tNone\tNone\tx\t1426604400000\tno\n")
    (root / "pre_dir" / "pre_2.tsv").write_text("9004\tNone\tNone\tx\t1426604400000\tno\n")
    lines = P.read_dump_folder(spark, str(root))
    assert sorted((r.file_name, r.line_no) for r in lines.collect()) == [("pre_1.tsv", 1), ("pre_1.tsv", 2)]
    assert [r.tweetid for r in P.accepted_dump_posts(lines).collect()] == [9001]
    assert [r.reason for r in P.dump_line_rejects(lines).collect()] == ["field_count"]


def test_corpus_and_word_files(spark, tmp_path):
    # Made-up corpus lines for the test.
    (tmp_path / "train.txt").write_text("p,1\tnoro virus\nn\tlunch\nno tab here\n")
    lines = lines_from_text_files(spark, str(tmp_path / "train.txt"))
    docs = sorted((r.doc_id, r.label, r.text) for r in read_labeled_corpus(lines).collect())
    assert docs == [(1, "p", "noro virus"), (2, "n", "lunch")]
    (tmp_path / "stop.txt").write_text("RT,http,RT,,a b\nignored,line\n")
    words = sorted(r.term for r in L.read_word_list_file(spark, str(tmp_path / "stop.txt")).collect())
    assert words == ["RT", "a b", "http"]
