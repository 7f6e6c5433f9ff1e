"""Licence families recognised by the scanner, and labelled paragraphs for training its classifier."""

from __future__ import annotations

import re
from itertools import product

UNKNOWN = "unknown"
NO_LICENSE = "none"

# Licence names and aliases by family.
NAMES = {
    "MIT": ["MIT License", "MIT", "Expat License"],
    "Apache": [
        "Apache License, Version 2.0",
        "Apache License",
        "Apache-2.0",
        "Apache Software License",
    ],
    "BSD": [
        "BSD License",
        "BSD 3-Clause License",
        "BSD-2-Clause",
        "Simplified BSD License",
        "BSD",
    ],
    "MPL": ["Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"],
    "GPL": [
        "GNU General Public License, version 3",
        "GNU General Public License",
        "GPL-2.0",
        "GPLv3",
        "GPLv2",
        "GPL",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL-2.1",
        "LGPL",
    ],
    "AGPL": ["GNU Affero General Public License", "AGPL-3.0", "AGPLv3", "AGPL"],
    "CC-BY": [
        "Creative Commons Attribution 4.0 License",
        "Creative Commons Attribution",
        "CC BY 4.0",
        "CC BY",
    ],
    "CC-BY-SA": [
        "Creative Commons Attribution-ShareAlike",
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "CC BY-SA",
    ],
    "CC-BY-ND": [
        "Creative Commons Attribution-NoDerivatives",
        "CC BY-ND 4.0",
        "CC BY-ND",
    ],
    "CC-BY-NC": [
        "Creative Commons Attribution-NonCommercial",
        "CC BY-NC 4.0",
        "CC BY-NC",
        "CC BY-NC-SA",
    ],
    "public-domain": ["CC0 1.0 Universal", "CC0", "Unlicense"],
    "proprietary": ["proprietary license", "end user license agreement"],
}

# Boilerplate that identifies a family without naming the licence.
NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies",
    ],
    "Apache": [
        "Unless required by applicable law or agreed to in writing, software distributed under the License"
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "is in the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "proprietary and confidential",
    ],
}

# Licences outside the known families, used as examples of the unknown class.
OTHER_NAMES = [
    "Academic Free License",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "CDDL-1.0",
    "Common Public License",
    "Eclipse Public License",
    "Elastic License 2.0",
    "EPL-2.0",
    "European Union Public License",
    "Free Art License",
    "GNU Free Documentation License",
    "ISC License",
    "Microsoft Public License",
    "Open Database License",
    "Open Font License, version 1.1",
    "Open Government License 3.0",
    "PostgreSQL License",
    "Python Software Foundation License",
    "Server Side Public License",
    "zlib License",
]

# Sentence templates that grant a licence by name.
GRANT_TEMPLATES = [
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Use of this source code is governed by the {} that can be found in the LICENSE file.",
    "This file is subject to the terms of the {}; you may not use it except in compliance with the License.",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {}.",
    "Copyright (c) 2020 The Authors. All rights reserved. Published under the {}.",
]

# Templates for the text that commonly surrounds a standard notice.
CONTEXT_TEMPLATES = [
    "{}.",
    "Copyright (c) 2020 The Authors. {}.",
    "Copyright 2015 Example Inc. {}.",
    "This work: {}.",
    "{} by the owner.",
]

# Hard negatives: sentences that mention licences or rights without stating terms for the document itself.
NON_LICENSE_MENTIONS = [
    "She lost her driving license last year and had to take the bus.",
    "You need a license to fish in this river.",
    "The restaurant is licensed to sell alcohol until midnight.",
    "He is a licensed electrician with ten years of experience.",
    "The police noted the license plate of the car.",
    "The broadcaster is funded by a license fee.",
    "Copyright law differs from country to country.",
    "The court heard a copyright dispute between the two publishers.",
    "They asked for permission to leave early.",
    "Planning permission was granted for the new school.",
    "The prisoner was released under strict conditions.",
    "Food was distributed under the supervision of volunteers.",
    "Grants are available under the new scheme.",
    "The company uses a proprietary blend of spices.",
    "Taxes redistribute income from one group to another.",
    "She studied at MIT before she got her pilot license.",
    "The report was published under a false name.",
    "With some poetic license, the story is true.",
    "The facts have been in the public domain since the trial.",
    "The city issued a business license to the shop.",
]

# Everyday permits, with templates for generating negative examples.
PERMITS = [
    "driving license",
    "hunting license",
    "liquor license",
    "marriage license",
    "medical license",
    "permission",
]
PERMIT_TEMPLATES = [
    "He applied for his {} in March.",
    "Her {} was suspended on Friday.",
    "They had no {} when the police stopped them.",
    "I have to renew my {} next week.",
    "How much does a {} cost?",
    "We finally got our {} after a long wait.",
]

# Licence short names that also have unrelated meanings, with templates for generating negative examples.
AMBIGUOUS_NAMES = ["MIT", "Apache", "BSD", "MPL", "EPL"]
AMBIGUOUS_NAME_TEMPLATES = [
    "He worked at {} for ten years.",
    "The {} team won the game on Sunday.",
    "We run {} on our old server.",
    "The {} building is near the station.",
    "A study by {} researchers was in the news.",
    "She wrote a book about the history of the {}.",
    "The event was hosted by the {} club.",
    "The {} office opens at nine.",
    "Visitors were met by the {} staff.",
    "This is a photo of the {} hall.",
    "They drove to the {} meeting.",
    "{} announced its new director.",
]

# Lowercase substrings that occur in licence statements.
LICENSE_KEYWORDS = [
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "permission",
    "redistribut",
    "proprietary",
    "creative commons",
    "cc by",
    "cc-by",
    "released under",
    "distributed under",
    "available under",
    "published under",
]


def templates() -> list[dict[str, object]]:
    """Return (``family``, ``paragraph``) templates. A family is confirmed only if the text contains one of its own."""
    phrases_by_family = {
        family: names + NOTICES.get(family, []) for family, names in NAMES.items()
    }
    return [
        {"family": family, "paragraph": text}
        for family, texts in phrases_by_family.items()
        for text in texts
    ]


def _extract_short_names() -> list[str]:
    """Return the first word, without its version, of each name or template containing none of ``LICENSE_KEYWORDS``."""
    phrases = [
        text.lower()
        for text in (*(row["paragraph"] for row in templates()), *OTHER_NAMES)
    ]
    unmatched_phrases = [
        text
        for text in phrases
        if not any(keyword in text for keyword in LICENSE_KEYWORDS)
    ]
    return sorted({re.split(r"\W|v\d", text)[0] for text in unmatched_phrases})


SHORT_NAMES = _extract_short_names()

# A paragraph whose lowercased text contains none of these can be skipped. Every name, notice and grant contains one.
PREFILTER_KEYWORDS = LICENSE_KEYWORDS + SHORT_NAMES


def examples() -> list[dict[str, object]]:
    """Return each example ``paragraph`` with its ``family`` label. ``held_out`` rows are for calibration, not training.

    Unknown licences are held out by name, so the calibration set includes names not seen in training.
    """
    negatives = NON_LICENSE_MENTIONS + [
        template.format(permit)
        for permit, template in product(PERMITS, PERMIT_TEMPLATES)
    ]
    negatives += [
        template.format(name)
        for name, template in product(AMBIGUOUS_NAMES, AMBIGUOUS_NAME_TEMPLATES)
    ]
    rows = [(NO_LICENSE, text, index % 5 == 0) for index, text in enumerate(negatives)]
    for (name_idx, name), grant in product(enumerate(OTHER_NAMES), GRANT_TEMPLATES):
        rows.append((UNKNOWN, grant.format(name), name_idx % 4 == 0))
    for family, names in NAMES.items():
        for (name_idx, name), (grant_idx, grant) in product(
            enumerate(names), enumerate(GRANT_TEMPLATES)
        ):
            rows.append((family, grant.format(name), (name_idx + grant_idx) % 5 == 4))
        rows += [
            (family, template.format(notice), False)
            for notice in NOTICES.get(family, [])
            for template in CONTEXT_TEMPLATES
        ]
    return [dict(zip(("family", "paragraph", "held_out"), row)) for row in rows]
