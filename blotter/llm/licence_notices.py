"""Notice templates for common licence families."""

# Common licence names by family.
_LICENCE_NAMES = {
    "MIT": ("MIT License", "MIT Licence", "Expat License"),
    "Apache": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD": ("BSD License", "BSD 3-Clause License", "BSD 2-Clause License"),
    "MPL": ("Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL 2.0"),
    "GPL": (
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPLv2",
        "GPLv3",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
    ),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPLv3"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 4.0",
        "CC BY-SA 3.0",
        "Creative Commons Attribution-ShareAlike License",
    ),
    "CC-BY-ND": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives License"),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC 3.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "public-domain": ("CC0 1.0", "Creative Commons Zero", "Unlicense"),
}
# Declaration sentences with a placeholder for the licence name.
_DECLARATIONS = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This project is licensed under the {}.",
    "Distributed under the terms of the {}.",
    "The text is available under the {}.",
)
# SPDX identifiers by family.
_SPDX_IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "MPL": ("MPL-2.0",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("AGPL-3.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}
_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as "
    "published by the Free Software Foundation"
)
# Opening text of standard licence grants and rights-reserved notices.
_GRANTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    **{
        family: (_GNU_GRANT.format(_LICENCE_NAMES[family][0]),)
        for family in ("GPL", "LGPL", "AGPL")
    },
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission",
        "Unauthorized copying of this file is strictly prohibited.",
        "Proprietary and confidential.",
    ),
}


def _build_notices(family: str) -> list[str]:
    declarations = [
        template.format(name)
        for name in _LICENCE_NAMES.get(family, ())
        for template in _DECLARATIONS
    ]
    spdx_tags = [
        f"SPDX-License-Identifier: {name}" for name in _SPDX_IDENTIFIERS.get(family, ())
    ]
    return [*declarations, *spdx_tags, *_GRANTS.get(family, ())]


# (family, notice) pairs.
TEMPLATES = tuple(
    (family, notice)
    for family in _LICENCE_NAMES | _GRANTS
    for notice in _build_notices(family)
)

# Hard negatives: synthetic sentences that resemble notices but declare no known licence family.
_UNKNOWN_LICENCE_NAMES = (
    "License",
    "Example Public License",
    "Open Data License, Version 2.0",
    "same terms",
)
HARD_NEGATIVES = (
    *(
        template.format(name)
        for name in _UNKNOWN_LICENCE_NAMES
        for template in _DECLARATIONS
    ),
    "The general public needs a license to fish here.",
    "They studied at MIT and were released under supervision.",
    "The Apache server was updated to version 2.0.",
    "All seats are reserved, and human rights are for all.",
    "Free software is the subject of this creative work on the commons.",
)
