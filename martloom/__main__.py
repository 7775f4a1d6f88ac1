import sys

from martloom.cli import main

sys.exit(main())
