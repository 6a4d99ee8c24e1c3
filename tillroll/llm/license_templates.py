"""Templates for licence detection, as (label, text) pairs. A label may have several templates.

Matching ignores case and punctuation. Long licences are represented by their distinctive sentences,
so that a document quoting only one of them is still detected.
"""

# The shortest phrases that identify three common licences.
KEY_PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)

# Standard notices and sentences from the published licence texts.
NOTICES = (
    ("agpl-3", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    ("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    (
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License.",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gfdl", "GNU Free Documentation License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ),
    ("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    ("gpl-3", "GNU General Public License, version 3"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ),
    (
        "mit",
        "The above copyright notice and this permission notice shall be included in all copies or"
        " substantial portions of the Software.",
    ),
    ("mpl-2", "SPDX-License-Identifier: MPL-2.0"),
    (
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

TEMPLATES = KEY_PHRASES + NOTICES
