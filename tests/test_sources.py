"""Readers and writers: text lines with their file, rows from memory, JSON."""
from logfold.sources.tables import read_lines


def test_read_lines_keeps_file_names(spark, scratch):
    for name, text in (("a.txt", "x y\nz\n"), ("b.txt", "w\n")):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    plain = read_lines(spark, scratch)
    assert sorted(r.value for r in plain.collect()) == ["w", "x y", "z"]
    tagged = read_lines(spark, scratch, with_file=True)
    files = {r.value: r.src_file.rsplit("/", 1)[-1] for r in tagged.collect()}
    assert files == {"x y": "a.txt", "z": "a.txt", "w": "b.txt"}
