"""Tests that banded alignment matches full alignment and scans find the right license and span."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm.kernels.alignment import align
from spokewise.llm.license_templates import TEMPLATES, Template
from spokewise.llm.licenses import TemplateIndex, scan_licenses
from tests.llm.made_up import make_documents_df, make_random_text, with_substitutions

WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=12)


@settings(max_examples=200, deadline=None, database=None)
@given(WORDS, WORDS)
def test_wide_band_finds_optimal_local_alignment(pattern, text):
    scores = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(pattern), len(text)):
        diagonal_score = scores[i, j] + (2 if pattern[i] == text[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    actual = align(np.array(pattern), np.array(text), 0, 12)
    assert actual.score == scores.max()
    assert [pattern[i] for i in actual.pattern_positions] == [
        text[j] for j in actual.text_positions
    ]


def collect_license_matches(spark, texts):
    rows = (
        scan_licenses(make_documents_df(spark, texts))
        .orderBy("doc_id", "start")
        .collect()
    )
    return [
        (r.doc_id, r.license, r.coverage, texts[r.doc_id][r.start : r.end])
        for r in rows
    ]


def render_template(template: Template) -> str:
    return template.text.replace("[", "").replace("]", "").rstrip(".")


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"{make_random_text(n, 9)}. {render_template(t)}. {make_random_text(-n, 9)}"
        for n, t in enumerate(TEMPLATES)
    ]
    assert collect_license_matches(spark, texts) == [
        (n, t.license, 1, render_template(t)) for n, t in enumerate(TEMPLATES)
    ]


def test_handles_edits_repeats_near_misses_and_edge_case_rows(spark):
    words = with_substitutions(render_template(TEMPLATES[1]), [10, 30]).split()
    edited = "\n * ".join(
        words[:20] + ["with", "a", "remark"] + words[20:60] + words[65:]
    )
    texts = [
        f"{make_random_text(1, 30000)} {edited}",
        None,
        "",
        "ALL RIGHTS RESERVED. All rights reserved",
        "Released under the Beer License, or licensed under the Apache License, Version 1.0",
        " ".join(words[:30]),
        "all rights",
        "reserved",
    ]
    assert collect_license_matches(spark, texts) == [
        (0, "MIT", pytest.approx(1 - 7 / 87), edited),
        (3, "All-Rights-Reserved", 1, "ALL RIGHTS RESERVED"),
        (3, "All-Rights-Reserved", 1, "All rights reserved"),
    ]
    assert collect_license_matches(spark, []) == []


def test_span_covers_entire_license_or_header(spark):
    header = """Licensed under the Apache License, Version 2.0 (the "License");
        you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and
        limitations under the License"""
    terms = f"""{render_template(TEMPLATES[1])}.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
        IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
        FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
        LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE"""
    texts = [
        f"{make_random_text(1, 9)} {text}. {make_random_text(2, 9)}"
        for text in (header, terms)
    ]
    assert collect_license_matches(spark, texts) == [
        (0, "Apache-2.0", 1, header),
        (1, "MIT", 1, terms),
    ]


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="words"):
        TemplateIndex([Template("MIT", "MIT License")])
