"""Standard notices, headers and addresses of licenses, wrapped as they are in source files."""

import textwrap

import pyarrow as pa
import pytest

from fragledger.llm import licenses

GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""

NOTICES = {
    "apache-2.0": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License. You may obtain a copy of the License at""",
                   """Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS""", "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION", "https://www.apache.org/licenses/LICENSE-2.0.txt"],
    "apache-1.1": ["This product includes software developed by the Apache Software Foundation (http://www.apache.org/).",
                   "http://www.apache.org/licenses/LICENSE-1.1"],
    "mit": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy""",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
            "https://opensource.org/licenses/MIT"],
    "isc": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies."""],
    "0bsd": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.

        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES"""],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Redistributions of source code must retain the above copyright notice, this list of conditions",
            "Redistributions in binary form must reproduce the above copyright notice"],
    "bsd-3-clause": ["""Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
        derived from this software without specific prior written permission."""],
    "bsd-4-clause": ["All advertising materials mentioning features or use of this software must display the following acknowledgement:"],
    "gpl-2.0": [GNU.format("General Public License", 2), "GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991",
                "http://www.gnu.org/licenses/old-licenses/gpl-2.0.html"],
    "gpl-3.0": [GNU.format("General Public License", 3), "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007"],
    "lgpl-2.0": [GNU.format("Library General Public License", 2)],
    "lgpl-2.1": [GNU.format("Lesser General Public License", 2.1), "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999"],
    "lgpl-3.0": [GNU.format("Lesser General Public License", 3)],
    "agpl-3.0": [GNU.format("Affero General Public License", 3), "https://www.gnu.org/licenses/agpl-3.0.html"],
    "gfdl": ["Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "http://mozilla.org/MPL/2.0/"],
    "mpl-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1", "http://www.mozilla.org/MPL/MPL-1.1.html"],
    "epl-1.0": ["""This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0""",
                "http://www.eclipse.org/legal/epl-v10.html"],
    "epl-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "cddl-1.0": ["The contents of this file are subject to the terms of the Common Development and Distribution License"],
    "bsl-1.0": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software",
                "http://www.boost.org/LICENSE_1_0.txt"],
    "zlib": ["In no event will the authors be held liable for any damages arising from the use of this software.",
             "Altered source versions must be plainly marked as such"],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "postgresql": ["Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee"],
    "openssl": ["This product includes software developed by the OpenSSL Project for use in the OpenSSL Toolkit"],
    "ncsa": ["to deal with the Software without restriction, including without limitation the rights to use"],
    "artistic-2.0": ["""Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed.

        Preamble

        This license establishes the terms under which a given free software Package may be copied"""],
    "ofl-1.1": ["This Font Software is licensed under the SIL Open Font License, Version 1.1.", "https://scripts.sil.org/OFL"],
    "elastic-2.0": ["You may not provide the software to third parties as a hosted or managed service"],
    "cc0-1.0": ["has waived all copyright and related or neighboring rights", "https://creativecommons.org/publicdomain/zero/1.0/"],
    "odbl-1.0": ["https://opendatacommons.org/licenses/odbl/1-0/"],
}


def labels(text):
    rules = licenses.signature_rules()
    return set(licenses.scan(pa.array([text]), rules, licenses.phrase_rules(licenses.PHRASES))[0]["labels"].as_py())


@pytest.mark.parametrize("label", NOTICES)
def test_standard_notices_have_their_label(label):
    for notice in NOTICES[label]:
        paragraphs = [" ".join(p.split()) for p in notice.split("\n\n")]
        lines = [line for p in paragraphs for line in [*textwrap.wrap(p, 60, break_long_words=False, break_on_hyphens=False), ""]]
        for text in (" ".join(paragraphs), "\n".join(lines), "\n".join(f" * {line}" for line in lines)):
            assert label in labels(text), text
        versions = {"gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0", "agpl-3.0", "apache-1.1", "apache-2.0", "mpl-1.1", "mpl-2.0"}
        assert labels(notice) & versions <= {label}


def test_text_about_software_has_no_license():
    assert labels("You may copy the file in source and binary form. The contents of this file are old; the authors like apache.org.") == set()
