"""Reading the rare JSON document that is too large or too deep for Spark's parser. Runs in tasks."""

import json
import re
from json.decoder import scanstring

from wardpost.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Projection spec: a scalar's truncation length, a dict of shapes by key or index, or [shape] for every entry.
Shape = int | dict | list

_TOKEN_PATTERN = re.compile(
    r'[ \t\r\n]*([\[\]{}:,"]|true|false|null|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|\Z)',
    re.ASCII,
)
_JSON_LITERALS = {"true": True, "false": False, "null": None}


class JsonNumber(str):
    """A JSON number stored as its source text."""


class _JsonTokenizer:
    def __init__(self, text: str):
        self._text, self._at = text, 0

    def take(self, *expected: str) -> str:
        """Consume the next token. Returns '"' for a string (call `content` next) and '' at end of input."""
        match = _TOKEN_PATTERN.match(self._text, self._at)
        if not match or (expected and match[1] not in expected):
            raise ValueError(f"not JSON at character {self._at}")
        self._at = match.end()
        return match[1]

    def content(self) -> str:
        content, self._at = scanstring(self._text, self._at)
        return content

    def value(self, token: str) -> object:
        """Convert a token to its scalar value, or to an empty container for an opening bracket."""
        if token in ("", "]", "}", ":", ","):
            raise ValueError(f"no value at character {self._at}")
        if token in ("{", "["):
            return {} if token == "{" else []
        return (
            self.content()
            if token == '"'
            else _JSON_LITERALS.get(token, JsonNumber(token))
        )


def read_json(text: str) -> object:
    """Parse JSON iteratively, with no size or depth limit.

    Raises ValueError for malformed JSON and for duplicate keys, which Spark's parser also rejects.
    """
    tokenizer = _JsonTokenizer(text)
    root = tokenizer.value(tokenizer.take())
    stack = [root] if isinstance(root, (dict, list)) else []
    while stack:
        parent = stack[-1]
        closing_bracket = "}" if isinstance(parent, dict) else "]"
        token = tokenizer.take(",", closing_bracket) if parent else tokenizer.take()
        if token == closing_bracket:
            stack.pop()
            continue
        token = tokenizer.take() if parent else token
        if isinstance(parent, dict):
            if token != '"' or (key := tokenizer.content()) in parent:
                raise ValueError("a key is missing or repeated")
            tokenizer.take(":")
            child = parent[key] = tokenizer.value(tokenizer.take())
        else:
            parent.append(child := tokenizer.value(token))
        if isinstance(child, (dict, list)):
            stack.append(child)
    tokenizer.take("")
    return root


def flatten_by_shape(root: object, shape: Shape) -> list[list[str]]:
    """Project a document onto `shape` and flatten it into lists of small JSON strings.

    Each repeated node is replaced by the index of the list that holds its entries. List 0 holds the root.
    """
    entry_lists: list[list[str]] = []

    def project(value: object, value_shape: Shape | None) -> object:
        if isinstance(value_shape, list):
            list_index = len(entry_lists)
            entries = [value] if isinstance(value, dict) else value
            entry_lists.append([])
            if isinstance(entries, list):
                entry_lists[list_index] = [
                    json.dumps(project(entry, value_shape[0])) for entry in entries
                ]
            return list_index
        if isinstance(value_shape, dict) and isinstance(value, dict):
            return {
                key: project(value[key], child_shape)
                for key, child_shape in value_shape.items()
                if key in value
            }
        if isinstance(value_shape, dict) and isinstance(value, list):
            max_length = max(
                (key + 1 for key in value_shape if isinstance(key, int)), default=0
            )
            return [
                project(element, value_shape.get(index))
                for index, element in enumerate(value[:max_length])
            ]
        if isinstance(value_shape, int) and isinstance(value, str):
            # Keep each distinct truncated character so that blank and validity checks give the same result.
            return value[:value_shape] + "".join(dict.fromkeys(value[value_shape:]))
        return value if isinstance(value, bool) else None

    project([root], [shape])
    return entry_lists
