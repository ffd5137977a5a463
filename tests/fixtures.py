"""Small PGN archives built in the tests (invented players and games)."""

from __future__ import annotations

# (white, black, ply, result, comment) — edge cases: text vs numeric ply order,
# repeated keys, a real draw, an unfinished game, zero-padded plies, a digit in
# a name, an empty tag, players without a finished game, an absent tag.
EDGE_GAMES = [
    ("ann", "bob", "9", "1-0", "Black resigns"),
    ("ann", "bob", "10", "1-0", "Black resigns"),
    ("ann", "bob", "100", "0-1", "White resigns"),
    ("ann", "bob", "10", "1/2-1/2", "Game drawn"),
    ("ann", "bob", "007", "*", "Game adjourned"),
    ("cy7", "bob", "", "0-1", "White resigns"),
    ("dee", "eve", "7", "*", "Game adjourned"),
    ("dee", "eve", None, "?", "Game aborted"),
]


def render(games, event: str = "t") -> list[str]:
    """PGN lines of the games: tags (NULL left out), blank, movetext with comment and result, blank."""
    out = []
    for white, black, ply, result, comment in games:
        out.append(f'[Event "{event}"]')
        for tag, val in (("White", white), ("Black", black), ("PlyCount", ply), ("Result", result)):
            if val is not None:
                out.append(f'[{tag} "{val}"]')
        out.append("")
        out.append(f"1. e4 {{{comment}}} {result}")
        out.append("")
    return out


def as_rows(file_id: int, lines: list[str]) -> list[tuple[int, int, str]]:
    return [(file_id, i + 1, v) for i, v in enumerate(lines)]


def rtf_wrap(lines: list[str]) -> list[str]:
    """The lines as an RTF document: header, control prefix on the first tag line, trailing backslashes."""
    esc = [v.replace("{", "\\{").replace("}", "\\}") + "\\" for v in lines]
    esc[0] = "\\plain\\f0\\fs20 " + esc[0]
    return ["{\\rtf1\\ansi\\deff0", "{\\fonttbl{\\f0\\fnil Monaco;}}", ""] + esc + ["}"]
