"""License notice templates used to train the classifier and confirm its predictions."""

from __future__ import annotations

# Format strings for common license declarations.
NOTICE_FORMATS = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Content is available under {}.",
    "Published under {}.",
    "Use of this source code is governed by {}.",
    "License: {}",
)

# License names and SPDX identifiers, keyed by license family.
LICENSE_NAMES = {
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "the AGPLv3"),
    "Apache": ("the Apache License, Version 2.0", "the Apache License", "Apache 2.0"),
    "BSD": ("the BSD License", "the BSD 3-Clause License", "a BSD-style license"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
        "the Creative Commons Attribution License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "the Creative Commons Attribution-NonCommercial-ShareAlike License",
        "the Creative Commons Attribution-NonCommercial-NoDerivatives License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "the Creative Commons Attribution-ShareAlike License",
    ),
    "GPL": (
        "the GNU General Public License, version 3",
        "the GNU General Public License, version 2",
        "the GNU GPL",
        "the GPLv2",
        "the GPLv3",
    ),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL", "the LGPLv3"),
    "MIT": ("the MIT License", "an MIT-style license", "MIT"),
    "MPL": ("the Mozilla Public License 2.0", "MPL 2.0"),
    "public-domain": ("CC0 1.0 Universal", "CC0", "the Unlicense"),
}
SPDX_IDENTIFIERS = {
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "GPL": ("GPL-2.0-only", "GPL-3.0-or-later"),
    "LGPL": ("LGPL-2.1-only", "LGPL-3.0-or-later"),
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} as published by the Free Software Foundation, either version 3 of the License, or "
    "(at your option) any later version."
)

# Paragraphs from the standard notices, as published by the license stewards.
STANDARD_NOTICES = {
    "AGPL": (_GNU_GRANT.format("Affero General Public License"),),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
    "GPL": (
        _GNU_GRANT.format("General Public License"),
        "You should have received a copy of the GNU General Public License along with this "
        "program.",
    ),
    "LGPL": (
        _GNU_GRANT.format("Lesser General Public License"),
        "You should have received a copy of the GNU Lesser General Public License along with this "
        "library.",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "Proprietary and confidential.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is in the public domain.",
        "This work has been dedicated to the public domain.",
    ),
}

# Negatives that can follow "licensed under": unsupported licenses and non-license phrases.
OTHER_LICENSE_NAMES = (
    "the Eclipse Public License 2.0",
    "the Artistic License, Version 2.0",
    "the Open Government Licence, version 3",
    "the Open Database License",
    "the zlib License",
    "a commercial license",
    "a separate agreement",
    "the Gambling Act",
    "the Freedom of Information Act",
    "a pseudonym",
    "the supervision of the state",
)

# Synthetic hard negatives that use license vocabulary without granting a license.
NEGATIVE_PARAGRAPHS = (
    "She renewed her driving license last year.",
    "The restaurant is licensed to sell wine, and all tables are reserved.",
    "Researchers at MIT released a study of public transport.",
    "Er kam mit dem Zug und blieb mit uns in der Stadt.",
    "The Apache lived in the south-west, and an Apache helicopter is named after them.",
    "Restart the Apache server after installing version 2.0.",
    "The gnu is an antelope that the general public knows as the wildebeest.",
    "Mozilla released version 3 of its browser, which also runs on BSD.",
    "The House of Commons debated funding for creative work.",
    "All citizens have rights, and some powers are reserved to the states.",
    "The engine has 400 cc and was built by hand in 4.0 hours.",
    "Permission to use the hall is granted free of charge to any person who asks.",
    "The terms and conditions of the following offer are subject to change without notice.",
    "This program copies a file from the source folder; you may modify the code.",
    "The domain of a function is the set of its inputs.",
    "The foundation published a free copy of the documentation.",
    "Which license should I choose for my software?",
)


def build_standard_templates() -> dict[str, list[str]]:
    """Return all notice templates, keyed by license family."""
    return {
        family: [
            *STANDARD_NOTICES.get(family, ()),
            *_format_notices(LICENSE_NAMES.get(family, ())),
            *(
                f"SPDX-License-Identifier: {name}"
                for name in SPDX_IDENTIFIERS.get(family, ())
            ),
        ]
        for family in sorted(LICENSE_NAMES.keys() | STANDARD_NOTICES.keys())
    }


def build_unknown_paragraphs() -> list[str]:
    """Return negative examples that resemble a notice but belong to no supported family."""
    return [
        *NEGATIVE_PARAGRAPHS,
        *_format_notices(OTHER_LICENSE_NAMES),
        "SPDX-License-Identifier: EPL-2.0",
    ]


def _format_notices(names: tuple[str, ...]) -> list[str]:
    return [
        notice_format.format(name) for name in names for notice_format in NOTICE_FORMATS
    ]
