"""The lookup loader takes the single data file of a folder and refuse anything else."""

import pytest

from tripmart.plans.zones import zone_file_load
from tripmart.sources.lineage import LoadError

HEADER = "LocationID,Borough,Zone,service_zone,extra\n"


def test_one_file_in_any_format(spark, tmp_path):
    folders = [tmp_path / name for name in ("csv", "json")]
    for folder in folders:
        folder.mkdir()
        (folder / "notes.txt").write_text("not a table")
    (folders[0] / "zones.CSV").write_text(HEADER + '007,," a ""b"", c\nd ","",1\n1,N/A,x,y,2\n')
    (folders[1] / "Zones.Json").write_text('{"LocationID": "007", "Borough": null, "Zone": " a \\"b\\", c\\nd ", "service_zone": ""}\n'
                                           '{"LocationID": 1, "Borough": "N/A", "Zone": "x", "service_zone": "y"}\n')
    for folder in folders:
        assert sorted(map(tuple, zone_file_load(spark, str(folder)).collect())) == [
            ("007", None, ' a "b", c\nd ', ""), ("1", "N/A", "x", "y")]


@pytest.mark.parametrize("files", [{}, {"a.txt": HEADER}, {"a.csv": HEADER + "1,a,b,c,d\n", "b.json": "{}"}, {"a.csv": HEADER},
                                   {"a.csv": "LocationID,Zone\n1,x\n"}])
def test_other_folders_are_refused(spark, tmp_path, files):
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    with pytest.raises(LoadError):
        zone_file_load(spark, str(tmp_path))
