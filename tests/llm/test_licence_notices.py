"""Licence notices of every length."""

from cabflow.llm import license_scan
from tests.llm.test_text_operators import frame, prose


def licences(spark, texts):
    return {(r.doc_id, r.license) for r in license_scan.scan_licenses(frame(spark, texts)).collect()}


def test_every_short_notice_is_found(spark):
    texts = [prose(1, 40) + "\nAll rights reserved.\n" + prose(2, 40), "Licensed under CC BY-NC 4.0.", "Licensed under the Apache License, Version 2.0.", "All rights are reserved"]
    assert licences(spark, texts) == {(0, "Proprietary"), (1, "CC-BY-NC-4.0"), (2, "Apache-2.0")}


def test_headers_and_whole_texts_are_told_apart(spark):
    header = "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} Public License as published by\n# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.\n"
    texts = [header.format(name, version) + prose(1, 50) for _, name, version in license_scan.GNU_LICENSES]
    expected = {(i, license) for i, (license, _, _) in enumerate(license_scan.GNU_LICENSES)}
    whole = dict(license_scan.TEMPLATES[-7:])
    texts += [prose(2, 30) + "\n" + text for text in whole.values()]
    assert licences(spark, texts) == expected | {(i + 5, license) for i, license in enumerate(whole)}
