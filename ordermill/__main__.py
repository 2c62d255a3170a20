import sys

from ordermill.cli import main

sys.exit(main())
