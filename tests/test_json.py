"""JSON folder discovery, reading and conversion on a small edge-case tree."""

import glob
import json
import os
from pyspark.sql import types as T
from lakeward.sources.objects import discover_json_folders, list_tree

# Made-up files covering nesting, widening, line-delimited text, corrupt and hidden files.
TREE = {
    "a/1.json": '[\n {"id": 1, "z": {"x": [1, 2]}},\n {"id": 2, "t": "2024-01-01T00:00:00"}\n]',
    "a/2.json": '{"id": 3.5, "b": true, "n": null, "big": 123456789012345678901234}',
    "a/sub/1.json": '{"id": "x"}',
    "l/1.json": '{"id": 1}\n{"id": 2}\n{"id": 3}',
    "bad/1.json": '{"id":',
    "bad/2.json": '{"id": 1}',
    "allbad/1.json": '{"id":',
    "no/x.jsonl": '{"id": 1}',
    "h/_x.json": '{"id": 1}',
    "h/y.json": '{"id": 2}',
    "h/z.json": "",
    "s p[1]/y.json": '{"id": 2}',
    "top.json": '{"id": 0}',
    "txt/notes.txt": "hello",
}


def _write_tree(root):
    for key, text in TREE.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write(text)


def test_discovery_uses_names_containing_json(spark, tmp):
    _write_tree(f"{tmp}/in")
    folders = {r[0] for r in discover_json_folders(list_tree(spark, f"{tmp}/in")).collect()}
    assert folders == {"a", "a/sub", "l", "bad", "allbad", "no", "h", "s p[1]", ""}


def test_listing_keeps_odd_names_and_leaves_out_the_excluded_folder(spark, tmp):
    _write_tree(f"{tmp}/in")
    for key in ("a/b/c/d/e/f/deep%20er+1.json", "_out/x.json"):
        os.makedirs(os.path.dirname(f"{tmp}/in/{key}"))
        open(f"{tmp}/in/{key}", "w").close()
    keys = {r["object_key"] for r in list_tree(spark, f"{tmp}/in", exclude=[f"{tmp}/in/_out"]).collect()}
    assert keys == set(TREE) | {"a/b/c/d/e/f/deep%20er+1.json"}
