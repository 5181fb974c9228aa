from rateboard.cli import main

main()
