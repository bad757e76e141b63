"""Loading manifests from a folder tree; the files are made up for these tests."""

import pytest

from recipedeck.plans.manifests import manifest_folder_load
from recipedeck.sources import manifest_folder

FILES = {
    "top.yml": b"recipes: [{name: a}]\r\n",
    "empty.yaml": b"",
    ".hidden.yml": b"recipes: []",
    "a/.ci/.deeper/x.yml": "recipes: [{name: é}, {name: b}]\n\n".encode(),
    "a/_drafts/y.yml": b"recipes: [",
    "a/_day=1/z.yml": b"recipes: [{name: z}]",
    "b [1]/{c}*.yml": b"{}",
    "b [1]/folder.yml/inside.yml": b"defaults: 1",
    "broken.yml": b"name: \xff\xfe",
    "notes.txt": b"recipes: []", "a/.ci/UPPER.YML": b"", "a/.ci/x.yml.bak": b"",
}


def test_every_manifest_of_a_tree_is_loaded_once(spark, tmp_path):
    tree = tmp_path / "tree [x]"
    for name, content in FILES.items():
        (tree / name).parent.mkdir(parents=True, exist_ok=True)
        (tree / name).write_bytes(content)
    out = str(tmp_path / "out")
    for _ in range(2):
        rows = manifest_folder_load(spark, str(tree), "/srv/recipes/", out).collect()
        found = {r["file_path"].removeprefix("/srv/recipes/"): r for r in rows}
        assert len(rows) == len(found)
        assert set(found) == {name for name in FILES if name.endswith((".yml", ".yaml"))}
        for name, row in found.items():
            assert row["size_bytes"] == len(FILES[name])
            assert row["content"] == FILES[name].decode("utf-8", "replace")
    usable = {name: row["n_recipes"] for name, row in found.items() if row["ok"]}
    assert usable == {"top.yml": 1, ".hidden.yml": 0, "a/.ci/.deeper/x.yml": 2, "a/_day=1/z.yml": 1, "b [1]/{c}*.yml": 0,
                      "broken.yml": 0}


def test_missing_and_empty_folders(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        manifest_folder_load(spark, str(tmp_path / "nowhere"))
    (tmp_path / "bare").mkdir()
    assert manifest_folder_load(spark, str(tmp_path / "bare"), out_dir=str(tmp_path / "out")).count() == 0


def test_tasks_list_the_tree(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest_folder, "_overlooked", lambda *_: pytest.fail("the driver listed the tree"))
    (tmp_path / "in/.ci").mkdir(parents=True)
    (tmp_path / "in/.ci/x.yml").write_bytes(b"recipes: []")
    rows = manifest_folder_load(spark, str(tmp_path / "in"), "", str(tmp_path / "out")).collect()
    assert [r["file_path"] for r in rows] == ["/.ci/x.yml"]
