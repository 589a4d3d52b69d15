"""The joined table from small text and CSV files made up by the test."""

import os

from cinegrain.plans.file_catalog import catalog_from_files
from cinegrain.sources.feeds import CREDIT_HEADER, KEYWORD_HEADER, MOVIE_HEADER


def _movie(movie_id: int, title: str) -> str:
    return ",".join([""] * 5 + [str(movie_id)] + [""] * 14 + [title, "", "", ""])


def test_catalog_from_made_up_files(spark, scratch_dir):
    files = {
        "movie_lines.txt": [MOVIE_HEADER, _movie(1, "First"), _movie(1, "Second"), _movie(2, "Other"), _movie(3, "")],
        "credit_lines.txt": [CREDIT_HEADER, "\"[{'credit_id': 'a'}, {'credit_id': 'b'}]\",[],1"],
        "keyword_lines.txt": [KEYWORD_HEADER, "1,[{'name': 'x'}]", "1,[{'name': 'y'}]"],
        "movie_links.csv": ["movieId,imdbId,tmdbId", "10,5,1", "11,,1", "12,6,", "13,7,junk"],
        "ratings.csv": ["userId,movieId,rating,timestamp", "1,10,4.0,100", "1,10,2.0,100", "2,10,3.0,100", ",10,1.0,1"],
    }
    for name, lines in files.items():
        with open(os.path.join(scratch_dir, name), "w") as file:
            file.write("\n".join(lines) + "\n")
    found = catalog_from_files(spark, scratch_dir, f"{scratch_dir}/out").collect()
    assert {(r.id, r.title, r.cast_members, r.crew_members, tuple(r.keywords or ()), r.movieId, r.avg_rating,
             r.rating_count) for r in found} == {
        (1, "First", 2, 0, ("x",), 10, 3.5, 2), (1, "First", 2, 0, ("y",), 10, 3.5, 2),
        (1, "First", 2, 0, ("x",), 11, None, None), (1, "First", 2, 0, ("y",), 11, None, None),
        (2, "Other", None, None, (), None, None, None)}
    assert len(found) == 5
