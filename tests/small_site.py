"""Raw text files for five synthetic movies, small enough to compute every expected result by hand."""

from pathlib import Path

LINES = {
    "movie": [
        "1^Alpha (1999)^ a heist ^90 minutes^May 1, 2000^1999^English ^Action|Crime ^Ann|Bo ^Cy",
        "2^Beta (2001)^^100 minutes^June 2, 2002^2001^English|Français^ACTION|Musical^Di^Ed",
        "3^Gamma (2003)^x^80 minutes^July 3, 2004^2003^English^Science Fiction|TV Movie|Action^Fay^Gus",
        "4^Delta (2005)^y^70 minutes^May 4, 2006^2005^English^Sci-Fi|Children^Hal^Ivy",
        "5^Epsilon (2007)^z^60 minutes^May 5, 2008^2007^English^Western^Jo^Kit",
    ],
    "rating": [
        "1,1,4.0,1262303999",
        "2,1,5.0,1262304000",
        "1,2,4.5,1262304000",
        "1,2,4.5,1262304001",
        "3,3,5.0,1260000000",
        "3,4,2.0,1260000000",
        "3,9,3.0,1260000000",
    ],
    "tag": [
        "1,1,heist,10",
        "2,1, heist ,11",
        "2,1,Classic,12",
        "3,2,so 'long',13",
        "3,9,orphan,14",
    ],
}


def write_deliveries(directory: Path) -> dict[str, str]:
    for kind, lines in LINES.items():
        (directory / kind).mkdir()
        (directory / kind / "first.csv").write_text(
            "\n".join(lines) + "\n", encoding="utf-8"
        )
    return {kind: str(directory / kind) for kind in LINES}
